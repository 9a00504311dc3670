"""Near-duplicate embeddings by lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the E8
lattice.  A key joins the points of one or more such blocks, and there are several
tables of keys.  A vector is stored in its own cell and meets there every vector whose
own cell or one of its nearest neighbour cells this is.  In the cells vectors are first
told apart by short sketches; those that may have a link are compared by their cosine
in double precision.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.components import connected_components, first_reached
from shopfunnel.llm.hot_keys import join_totals
from shopfunnel.llm.lattice import cells
from shopfunnel.sources.tables import materialize, table_path

COSINE = 0.9
PROBES = 4
#: Width of a cell in projected units, and tables, by the blocks of a key: 98 % or more of pairs of cosine 0.90 to 0.92 meet.
LATTICES = {1: (1.6, 6), 2: (2.0, 8), 3: (2.2, 16)}
#: Vectors from which keys have two blocks, and three; cells would fill up as the table grows.
MORE_BLOCKS = (500_000, 50_000_000)
#: Bits of a sketch, and how many may differ in a link: more do in one of 10,000 links of cosine 0.9.
SKETCH_BITS, MOST_APART = 256, 60
#: Vectors compared at once; a fuller cell is compared block by block.
COMPARED = 1024
#: Rows that a task compares.
ROWS_PER_TASK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@functools.lru_cache(maxsize=256)
def _directions(size: int, columns: int, table: int, block: int) -> np.ndarray:
    return np.random.default_rng([size, columns, table, block]).normal(size=(size, columns))


def vector_cells(unit: np.ndarray, blocks: int = 1) -> np.ndarray:
    """Keys by vector, table and probe; the first of each table is the vector's own cell."""
    width, tables = LATTICES[blocks]
    out = []
    for table in range(tables):
        found = [(2 * b + 1) * cells(unit @ _directions(unit.shape[1], 8, table, b) / width, PROBES, table) for b in range(blocks)]
        own = sum(keys[:, :1] for keys in found)
        out.append(np.concatenate([own, *(own + keys[:, 1:] - keys[:, :1] for keys in found)], 1))
    return np.stack(out, 1)


def sketches(unit: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits a vector: the sides of random planes that it lies on."""
    return np.packbits(unit @ _directions(unit.shape[1], SKETCH_BITS, 0, 0) > 0, axis=1)


def _meet_here(one: np.ndarray, other: np.ndarray, cell: int) -> np.ndarray:
    """Of pairs given by their cells, those whose first common cell is ``cell``, so that each pair counts once."""
    from_one = (other == one[:, :, :1]).any(2)
    from_other = (one == other[:, :, :1]).any(2)
    table = (from_one | from_other).argmax(1)
    row = np.arange(len(one))
    return np.where(from_one[row, table], one[row, table, 0], other[row, table, 0]) == cell


def _stored(blocks: int) -> Callable:
    """A row for each cell that a vector is stored in or probes."""

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.iloc[begin : begin + 2000]
                unit = _unit(part["vector"].tolist())
                keys = vector_cells(unit, blocks)
                own = np.zeros(keys.shape, bool)
                own[:, :, 0] = True
                times = keys[0].size
                yield pd.DataFrame({
                    "cell": keys.ravel(),
                    "own": own.ravel(),
                    "node": np.repeat(part["node"].to_numpy(), times),
                    "sketch": np.repeat(np.array([s.tobytes() for s in sketches(unit)], object), times),
                })

    return store


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of two or more rows that are equal in sorted ``columns``."""
    changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    edges = np.concatenate(([0], np.flatnonzero(changes) + 1, [len(columns[0])]))
    for k in np.flatnonzero(np.diff(edges) > 1):
        yield edges[k], edges[k + 1]


def _alike(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that have another one of like sketch in their cell, one of the two being stored there."""
    rows = rows.sort_values(["cell", "one", "other"], ignore_index=True)
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    own, block, one, other = (rows[c].to_numpy() for c in ("own", "block", "one", "other"))
    kept = np.zeros(len(rows), bool)
    for a, b in _runs(rows["cell"].to_numpy(), one, other):
        apart = np.zeros((b - a, b - a), np.uint16)
        for word in sketch[a:b].T:
            apart += np.bitwise_count(word[:, None] ^ word)
        near = (apart <= MOST_APART) & (own[a:b, None] | own[a:b])
        np.fill_diagonal(near, False)
        if one[a] != other[a]:
            near &= block[a:b, None] != block[a:b]
        kept[a:b] = near.any(1)
    return rows.loc[kept, ["cell", "one", "other", "block", "node"]]


def _keyed(blocks: int) -> Callable:
    """Adds to each vector its cells' keys."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = vector_cells(_unit(batch["vector"].tolist()), blocks)
                yield batch.assign(keys=list(keys.reshape(len(batch), -1)))

    return add


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links found in each cell: every vector's number of links there and the first vector that it reaches."""
    found = []
    rows = rows.sort_values(["cell", "one", "other", "node"], ignore_index=True)
    units, keys = _unit(rows["vector"].tolist()), np.stack(rows["keys"].tolist())
    keys = keys.reshape(len(rows), rows["tables"].iloc[0], -1)
    cell, one, other, block, nodes, copies = (rows[c].to_numpy() for c in ("cell", "one", "other", "block", "node", "copies"))
    for begin, end in _runs(cell, one, other):
        unit = units[begin:end]
        a, b = np.nonzero(np.triu(unit @ unit.T >= COSINE, 1))
        if one[begin] != other[begin]:
            apart = block[begin + a] != block[begin + b]
            a, b = a[apart], b[apart]
        if not len(a):
            continue
        here = [_meet_here(keys[begin + a[k : k + 20_000]], keys[begin + b[k : k + 20_000]], cell[begin]) for k in range(0, len(a), 20_000)]
        a, b = a[np.concatenate(here)], b[np.concatenate(here)]
        linked = np.zeros((end - begin, end - begin), bool)
        linked[a, b] = linked[b, a] = True
        links = linked @ copies[begin:end].astype(np.int64)
        node = nodes[begin:end]
        some = links > 0
        found.append(pd.DataFrame({"a": node[some], "b": node[first_reached(linked)][some], "links": links[some]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def near_vector_groups(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``embeddings``.

    ``n_links`` counts the other vectors of cosine ``COSINE`` or more that were
    found, ``component_id`` is the least id reached by links and ``kept`` marks the
    vectors bearing that id.  Equal vectors are compared once, as one.  Null and zero
    vectors and ones with null, infinite or NaN components link with nothing.
    Vectors are of one length; other columns are ignored.  Rows repeating an id count
    as vectors of their own in ``n_links``.
    """
    vector = F.col(vector_column)
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), usable(vector).alias("usable")
    ).withColumns({"high": F.xxhash64("vector"), "low": F.xxhash64("vector", F.lit(1))})
    same = ["high", "low"]
    nodes = rows.where("usable").groupBy(same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    nodes = materialize(nodes, "near_vectors")
    blocks = 1 + sum(nodes.count() >= n for n in MORE_BLOCKS)
    stored = nodes.select("node", "vector").mapInPandas(_stored(blocks), "cell long, own boolean, node long, sketch binary")
    stored = materialize(stored, "near_vectors")
    full = stored.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("held")).where("n > 1 and held")
    full = full.select("cell", "n", F.ceil(F.col("n") / COMPARED).alias("parts"))
    placed = join_totals(stored, full, "cell", stored.count()).withColumn("block", F.pmod(F.xxhash64("node"), "parts"))
    met = placed.withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select("cell", "own", "node", "sketch", "block", F.least("block", "against").alias("one"), F.greatest("block", "against").alias("other"))
    tasks = (full.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0) // ROWS_PER_TASK + 16
    task = F.pmod(F.xxhash64("cell", "one", "other"), F.lit(tasks)).alias("task")
    alike = met.groupBy(task).applyInPandas(_alike, "cell long, one long, other long, block long, node long")
    alike = materialize(alike, "near_vectors")
    tasks = alike.count() // ROWS_PER_TASK + 16
    task = F.pmod(F.xxhash64("cell", "one", "other"), F.lit(tasks)).alias("task")
    compared = nodes.select("node", "copies", "vector").join(alike.select("node").distinct(), "node")
    kind = embeddings.schema[vector_column].dataType.simpleString()
    compared = materialize(compared.mapInPandas(_keyed(blocks), f"node long, copies long, vector {kind}, keys array<long>"), "near_vectors")
    pairs = alike.join(compared.withColumn("tables", F.lit(LATTICES[blocks][1])), "node").groupBy(task)
    ties = materialize(pairs.applyInPandas(_compare, "a long, b long, links long"), "near_vectors")
    links = ties.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(ties, "near_vectors")
    known = nodes.select(*same, "node", "copies").join(links, "node", "left").join(joined, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable")
    )
    return rows.drop("vector").join(known, [*same, "usable"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates' count and group."""
    return near_vector_groups(spark.read.parquet(table_path(data_dir, "embeddings")))
