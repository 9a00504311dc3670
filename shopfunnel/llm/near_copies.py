"""Exact Jaccard self-join of whole documents on their word shingles.

Documents link when their shingle sets share 75 % of their union.  The join never
compares documents that cannot link, and it misses none that do:

1. Every document sends the lowest-hashed part of its set, packed by hash range, and
   learns how many of those shingles other documents have too.  Linked documents
   share more than a known number, so the rest (most of a corpus) drop out here.
2. Equal sets collapse into one node each.  Nodes do the same with their whole sets,
   of which three quarters must be found elsewhere.
3. Nodes that are left are indexed by prefixes ordered from rare to frequent shingles.  Rare ones
   are indexed singly.  Frequent ones are indexed in pairs of one class, for which the
   prefix is extended until two linked sets must share a rare shingle or a pair.
4. Nodes that meet in the index are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.components import connected_components, first_reached
from shopfunnel.llm.hot_keys import join_totals
from shopfunnel.llm.text import shingle_set
from shopfunnel.sources.tables import materialize, table_path

PERCENT = 75
WORDS = 5
#: Documents whose sets are packed together; a shingle in many of them is sent once.
BLOCK = 4096
#: Characters of text from which on a block ends earlier.
BLOCK_CHARS = 8_000_000
#: Documents per hash range, so that a range stays as large as the input grows.
DOCUMENTS_PER_RANGE = 8_192
#: Documents holding a shingle from which on it counts as frequent.
FREQUENT = 50
#: The commonest shingles kept as frequent, 8 bytes each; the choice affects speed, not results.
MOST_FREQUENT = 500_000
#: Nodes compared at once.
COMPARED = 512
#: Ids up to which a selection of documents is broadcast, 8 bytes each.
BROADCAST_NODES = 2_000_000
_SHARED = 1 << 16


def least_overlap(size):
    """Fewest shingles that a set of ``size`` shares with a linked one."""
    return -(-PERCENT * size // 100)


def _extra(size):
    return np.maximum(1, size // 8)


def _prefix(size: int) -> int:
    """Lowest-hashed shingles sent at first: two linked sets share ``_extra`` of the smaller one's at least."""
    return int(size - least_overlap(size) + _extra(size))


def _texts(batch: pd.DataFrame) -> list[np.ndarray]:
    return [shingle_set(text, WORDS) for text in batch["text"]]


def _sets(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u8") for s in batch["shingles"]]


def _cut(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Blocks of at most ``BLOCK`` documents and, but for the last one, ``BLOCK_CHARS`` characters."""
    sizes = batch.iloc[:, 1].str.len().fillna(0).to_numpy(np.int64)
    group = np.cumsum(sizes) // BLOCK_CHARS + np.arange(len(batch)) // BLOCK * (1 << 40)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(batch)]))
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        if end > begin:
            yield batch.iloc[begin:end]


def _blocks(ranges: int, sets_of: Callable, sent: Callable):
    """Documents to packed index rows: one per hash range and block, and one naming the block's documents.

    ``sets_of`` gives the shingle sets of a batch, ``sent`` how many of a set's lowest are packed.
    """
    shift = np.uint64(64 - (ranges - 1).bit_length()) if ranges > 1 else None

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in _cut(batch):
                sets = sets_of(rows)
                block, number = (part << 32) + number, number + 1
                prefixes = [s[: sent(len(s))] for s in sets if len(s)]
                owners = np.repeat(np.flatnonzero([len(s) > 0 for s in sets]), [len(p) for p in prefixes])
                hashes = np.concatenate(prefixes) if prefixes else np.empty(0, np.uint64)
                order = np.argsort(hashes)
                hashes, owners = hashes[order], owners[order]
                firsts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.empty(0, int)
                counts = np.diff(np.append(firsts, len(hashes)))
                inside = np.bincount(owners[np.repeat(counts > 1, counts)], minlength=len(sets))
                hashes, payload = hashes[firsts], np.where(counts > 1, _SHARED + counts, owners[firsts]).astype("<u4")
                where = (hashes >> shift).astype(int) if shift is not None else np.zeros(len(hashes), int)
                rest = (hashes >> (shift - np.uint64(32))).astype("<u4") if shift is not None else (hashes >> np.uint64(32)).astype("<u4")
                edges = np.searchsorted(where, np.arange(ranges + 1))
                named = [
                    {"doc_id": int(d), "n": len(s), "high": int(s.sum(dtype=np.uint64).astype(np.int64)), "low": int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).astype(np.int64)), "inside": int(i)}
                    for d, s, i in zip(rows["doc_id"], sets, inside, strict=True)
                ]
                out = [(-1, block, None, None, named)]
                out += [(r, block, rest[a:b].tobytes(), payload[a:b].tobytes(), None) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
                yield pd.DataFrame(out, columns=["part", "block", "hashes", "payload", "documents"])

    return pack


_PACKED = "part int, block long, hashes binary, payload binary, documents array<struct<doc_id: long, n: long, high: long, low: long, inside: long>>"


def _count_shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Within one hash range: each document's shingles that another block has, and the frequent shingles."""
    hashes = np.concatenate([np.frombuffer(x, "<u4") for x in rows["hashes"]])
    payload = np.concatenate([np.frombuffer(x, "<u4") for x in rows["payload"]])
    # Sorted in place with each entry's number in the low half: a range's arrays are large.
    ordered = hashes.astype(np.uint64) << np.uint64(32)
    del hashes
    ordered |= np.arange(len(ordered), dtype=np.uint64)
    ordered.sort()
    entry, values = ordered.astype(np.uint32), (ordered >> np.uint64(32)).astype(np.uint32)
    del ordered
    firsts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    values, blocks = values[firsts], np.diff(np.append(firsts, len(entry)))
    held = np.add.reduceat(np.where(payload < _SHARED, 1, payload - _SHARED)[entry], firsts).astype(np.int64)
    credited = entry[np.repeat(blocks > 1, blocks)]
    credited = credited[payload[credited] < _SHARED]
    ends = np.cumsum([len(x) // 4 for x in rows["hashes"]])
    block = np.searchsorted(ends, credited, "right")
    found, hits = np.unique(block * _SHARED + payload[credited], return_counts=True)
    frequent = held >= FREQUENT
    edges = np.searchsorted(found, np.arange(len(rows) + 1) * _SHARED)
    out = [(n, found[a:b] % _SHARED, hits[a:b]) for n, a, b in zip(rows["block"], edges[:-1], edges[1:], strict=True) if b > a]
    out.append((-1, values[frequent].astype(np.int64), held[frequent]))
    return pd.DataFrame(out, columns=["block", "places", "hits"]).assign(part=key[0])


def _add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A block's documents with their hits in all hash ranges."""
    hits = np.bincount(np.concatenate(rows["places"].tolist()), np.concatenate(rows["hits"].tolist())).astype(np.int64)
    found = np.flatnonzero(hits)
    return pd.DataFrame({"block": key[0], "place": found, "hits": hits[found]})


def _shared(documents: DataFrame, ranges: int, sets_of: Callable, sent: Callable) -> tuple[DataFrame, DataFrame]:
    """Each document with ``shared``, how many of its sent shingles others sent too; and the frequent shingles."""
    index = materialize(documents.mapInPandas(_blocks(ranges, sets_of, sent), _PACKED), "near_copies")
    known = index.where("part < 0").select("block", F.posexplode("documents").alias("place", "d")).select("block", "place", "d.*")
    packed = index.where("part >= 0").select("part", "block", "hashes", "payload").groupBy("part")
    counted = materialize(packed.applyInPandas(_count_shared, "block long, places array<long>, hits array<long>, part int"), "near_copies")
    hits = counted.where("block >= 0").groupBy("block").applyInPandas(_add_up, "block long, place long, hits long")
    shared = known.join(hits, ["block", "place"], "left").withColumn("shared", F.col("inside") + F.coalesce("hits", F.lit(0)))
    return shared.drop("block", "place", "inside", "hits"), counted.where("block < 0").select("part", F.inline(F.arrays_zip(F.col("places").alias("place"), "hits")))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``ordered`` holds."""
    place = np.searchsorted(ordered, values)
    return ordered[np.minimum(place, len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), bool)


def _band(size: int) -> int:
    """Size class; linked sets are in the same or in neighbouring classes."""
    return int(np.log(size) / np.log(100 / PERCENT) + 1e-9)


def _pairs_of(hashes: np.ndarray, band: int, classes: int) -> list[int]:
    """Pairs of frequent shingles of one class, as hashes that hold for one size band."""
    out = []
    group = hashes % np.uint64(classes)
    for g in np.unique(group):
        own = hashes[group == g]
        a, b = np.triu_indices(len(own), 1)
        out.append((own[a] * np.uint64(0x9E3779B97F4A7C15)) ^ (own[b] + np.uint64(band)))
    return np.concatenate(out).astype(np.int64).tolist() if out else []


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index keys of a set; any two linked sets that differ have one in common.

    ``frequent`` marks the frequent ones among the sorted ``shingles``.  At most
    ``spare`` of a prefix are missing in a linked set.  With ``classes`` classes, one
    more than ``spare + classes`` shingles leave two of a class or a rare one.
    """
    size = len(shingles)
    if size < 3:  # so small a set links with equal ones only
        return np.empty(0, np.int64)
    order = np.concatenate([shingles[~frequent], shingles[frequent]])
    rare, spare = int(np.count_nonzero(~frequent)), int(size - least_overlap(size))
    keys = order[: min(rare, spare + 1)].astype(np.int64).tolist()
    if rare <= spare:
        keys = order[:rare].astype(np.int64).tolist()
        for band in (_band(size) - 1, _band(size)):
            classes = max(1, int((100 / PERCENT) ** max(0, band)) // 16)
            keys += _pairs_of(order[rare : spare + classes + 1], band, classes)
    return np.unique(np.array(keys, np.int64))


def links_within(shingles: list[np.ndarray], compared: int | None = None) -> np.ndarray:
    """Which sets link, exactly, as a symmetric matrix; one of a link's two is among the ``compared`` first ones."""
    compared = len(shingles) if compared is None else compared
    sizes = np.array([len(s) for s in shingles])
    values = np.concatenate(shingles)
    owner = np.repeat(np.arange(len(shingles)), sizes)
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[place] > 1
    owner, place = owner[shared], place[shared]
    _, place = np.unique(place, return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sizes), compared), np.float32)
    width = 4096
    edges = np.searchsorted(place, np.arange(0, (place[-1] if len(place) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        held = np.zeros((len(sizes), width if b - a > width else max(1, int(place[b - 1] - k * width + 1) if b > a else 1)), np.float32)
        held[owner[a:b], place[a:b] - k * width] = 1
        common += held @ held[:compared].T
    linked = np.zeros((len(sizes), len(sizes)), bool)
    linked[:, :compared] = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :compared] - common)
    linked[:compared] |= linked[:, :compared].T
    np.fill_diagonal(linked, False)
    return linked


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links in each candidate group among the rows: every node's number of linked documents and the first node that it reaches."""
    ties = []
    for (_, one, other), group in rows.sort_values("upper").groupby(["cluster", "one", "other"], sort=False):
        lower = int(np.count_nonzero(~group["upper"]))
        if len(group) < 2 or not lower:
            continue
        nodes = group["node"].to_numpy()
        linked = links_within([np.frombuffer(s, "<u8") for s in group["shingles"]], lower)
        if one != other:  # links inside a block count where it is compared with itself
            own = group["own"].to_numpy()
            linked &= own[:, None] != own
        links = linked @ group["copies"].to_numpy(np.int64)
        some = links > 0
        ties.append(pd.DataFrame({"a": nodes[some], "b": nodes[first_reached(linked)][some], "links": links[some]}))
    return pd.concat(ties) if ties else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def _candidates(nodes: DataFrame) -> DataFrame:
    """``(node, upper, cluster)``: groups of nodes that meet in the index, directly or through others.

    Linked sets are of one size band or of neighbouring ones, so a group holds nodes
    of one band and, as ``upper`` ones, of the next; every node is in both roles.
    """
    roles = F.array(F.struct((F.col("node") * 2).alias("role"), "band"), F.struct((F.col("node") * 2 + 1).alias("role"), (F.col("band") - 1).alias("band")))
    keys = nodes.select("keys", F.inline(roles)).select("role", "band", F.explode("keys").alias("key"))
    keys = materialize(keys.select("role", F.xxhash64("key", "band").alias("key")), "near_copies")
    least = keys.groupBy("key").agg(F.min("role").alias("a"), F.count("*").alias("n")).where("n > 1")
    meeting = keys.join(least, "key").select("a", F.col("role").alias("b"))
    groups = connected_components(meeting, "near_copies")
    return groups.select(F.shiftright("node", 1).alias("node"), (F.pmod("node", F.lit(2)) == 1).alias("upper"), F.col("component").alias("cluster"))


def _small(ids: DataFrame) -> DataFrame:
    """Ids marked for broadcast when there are few enough of them."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_NODES else ids


def near_copy_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for each row of ``documents``.

    ``component_id`` is the least id that a document reaches by links, itself
    included, and ``n_links`` counts the other rows that it links with directly.  Texts of fewer than five words are one shingle; null texts and texts
    without words have none and link with nothing.  Rows of one id count as one
    document in links.  Rows without an id are left out; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    ranges = 1 << max(3, (documents.count() // DOCUMENTS_PER_RANGE).bit_length())
    known, _ = _shared(texts, ranges, _texts, _prefix)
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * PERCENT / 100) / 8))
    near = known.where((F.col("n") > 0) & (F.col("shared") >= needed))
    sets = materialize(near.groupBy("n", "high", "low").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "near_copies")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [s.tobytes() for s in _texts(batch)]})

    chosen = _small(sets.select(F.col("node").alias("doc_id")).distinct())
    nodes = materialize(texts.join(chosen, "doc_id").mapInPandas(hashed, "doc_id long, shingles binary"), "near_copies")
    found, frequents = _shared(nodes, ranges, _sets, int)
    left = materialize(found.where(F.col("shared") >= F.ceil(F.col("n") * PERCENT / 100)).select("doc_id").distinct(), "near_copies")

    bits = ranges.bit_length() - 1
    top = frequents.orderBy(F.desc("hits"), "part", "place").limit(MOST_FREQUENT).select("part", "place").toPandas()
    frequent = np.sort((top["part"].to_numpy(np.uint64) << np.uint64(32)) | top["place"].to_numpy(np.uint64))
    shared = spark.sparkContext.broadcast(frequent)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _sets(batch)
            keys = [signatures(s, _among(s >> np.uint64(32 - bits), shared.value)) for s in found]
            bands = [_band(max(1, len(s))) for s in found]
            yield pd.DataFrame({"node": batch["doc_id"], "band": bands, "shingles": batch["shingles"], "keys": keys})

    nodes = materialize(nodes.join(_small(left), "doc_id").mapInPandas(indexed, "node long, band int, shingles binary, keys array<long>"), "near_copies")

    grouped = materialize(_candidates(nodes), "near_copies")
    sizes = grouped.groupBy("cluster").agg(F.count("*").alias("n"), F.min("upper").alias("only_upper")).where("n > 1 and not only_upper")
    placed = join_totals(grouped, sizes, "cluster", grouped.count()).withColumn("blocks", F.ceil(F.col("n") / COMPARED))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    met = placed.withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("node", "cluster", "upper", "blocks", "own", F.least("own", "against").alias("one"), F.greatest("own", "against").alias("other"))
    tasks = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(8 * ranges))).otherwise(F.xxhash64("cluster", "one", "other"))
    copies = sets.groupBy("node").agg(F.max("copies").alias("copies"))
    compared = met.join(nodes.select("node", "shingles").join(copies, "node"), "node").groupBy(tasks.alias("task"))
    ties = materialize(compared.applyInPandas(_compare, "a long, b long, links long"), "near_copies")
    links = ties.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(ties, "near_copies")

    named = sets.join(joined, "node", "left").join(links, "node", "left").select(
        "n", "high", "low", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return known.join(named, ["n", "high", "low"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.when(F.col("n") > 0, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_copy_components(spark.read.parquet(table_path(data_dir, "documents")))
