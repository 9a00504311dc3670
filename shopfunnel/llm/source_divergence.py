"""How each source's vocabulary differs from its language's and from the other sources'.

A term's share of a group (a language, or one source in it) is a smoothed whole number of
billionths.  Two groups diverge on a term by ``(p - q)^2 / (p + q)``.  The report ranks, for every
source, the other sources by their total divergence and the terms that it overuses most.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfunnel.sources.tables import materialize, table_path

FEWEST_DOCUMENTS = 10
TOP_TERMS = 10
#: Letters A-Z in lower case; every other ASCII character but a-z separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_HELD_TERMS = 500_000
_CELLS_AT_ONCE = 4_000_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by ``lang`` and ``source``, in parts that add up."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in found.items():
            if counts:
                yield pa.record_batch({
                    "lang": pa.repeat(lang, len(counts)),
                    "source": pa.repeat(source, len(counts)),
                    "term": pa.array(list(counts), pa.binary()).view(pa.string()),
                    "count": pa.array(list(counts.values()), pa.int64()),
                    "docs": pa.array(list(map(docs.__getitem__, counts)), pa.int64()),
                })
        found.clear()

    held = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            terms = text.translate(_TERM_BYTES).split()
            counts, docs = found[lang, source]
            held -= len(counts)
            counts.update(terms)
            docs.update(set(terms))
            held += len(counts)
            if held > _HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 2) / size)`` in whole numbers, three digits at a time."""
    rest = np.asarray(counts, np.int64) + 2
    total = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        total = total * 1000 + rest // sizes
        rest = rest % sizes
    return total + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _pair_sums(terms: DataFrame, sizes: pd.DataFrame) -> DataFrame:
    """Total divergence of every two sources of a language over its terms.

    Each task lays its terms out as rows of a matrix with one column per source.
    """
    langs = {lang: (rows["source"].tolist(), rows["size"].to_numpy()) for lang, rows in sizes.groupby("lang")}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in langs.items()}
        places = {lang: pd.Index(names) for lang, (names, _) in langs.items()}
        seen = set()
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                seen.add(lang)
                place, size = places[lang], langs[lang][1]
                step = max(1, _CELLS_AT_ONCE // len(size))
                for begin in range(0, len(rows), step):
                    part = rows.iloc[begin : begin + step]
                    counts = np.zeros((len(part), len(size)), np.int64)
                    at = np.repeat(np.arange(len(part)), part["sources"].map(len)), place.get_indexer(np.concatenate(part["sources"].array))
                    counts[at] = np.concatenate(part["counts"].array)
                    share = shares(counts, size)
                    for i in range(len(size)):
                        totals[lang][i] += divergence(share, share[:, i : i + 1]).sum(0)
        for lang in seen:
            names = langs[lang][0]
            for i, name in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": totals[lang][i]})

    parts = terms.select("lang", "sources", "counts").mapInPandas(sums, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _by_source(terms: DataFrame) -> DataFrame:
    return terms.select("lang", "term", "lang_count", F.inline(F.arrays_zip("sources", "counts")).alias("source", "count"))


def _top_terms(terms: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The terms that each source overuses most, found among cells of equal counts.

    All terms with the same count in the source and in the language share one value, so
    values are ranked on cells; only the terms of the cells that reach the report are sorted.
    """
    uses = _by_source(terms)
    cells = uses.groupBy("lang", "source", "count", "lang_count").agg(F.count("*").alias("terms"))
    of_lang = sizes.where("source IS NULL").select("lang", F.col("size").alias("lang_size"))

    @F.pandas_udf("long")
    def overuse(count: pd.Series, size: pd.Series, lang_count: pd.Series, lang_size: pd.Series) -> pd.Series:
        p, q = shares(count.to_numpy(), size.to_numpy()), shares(lang_count.to_numpy(), lang_size.to_numpy())
        return pd.Series(np.where(p > q, divergence(p, q), -1))

    valued = cells.join(sizes, ["lang", "source"]).join(of_lang, "lang")
    valued = valued.withColumn("value", overuse("count", "size", "lang_count", "lang_size")).where("value >= 0")
    valued = materialize(valued.select("lang", "source", "count", "lang_count", "terms", "value"), "divergence_cells")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = (
        valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
        .withColumn("before", F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)))
        .select("lang", "source", "value", F.coalesce("before", F.lit(0)).alias("before")).where(F.col("before") < top)
    )
    chosen = valued.join(first, ["lang", "source", "value"]).drop("terms")
    by_term = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (
        uses.join(chosen, ["lang", "source", "count", "lang_count"])
        .withColumn("place", F.row_number().over(by_term)).where(F.col("place") <= top)
        .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def source_divergence(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: for every source the other sources of its language
    (part ``pair``) and its ``top`` overused terms (part ``term``), most divergent first.

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased; a language keeps those in
    at least ``fewest`` of its documents.  Null texts, languages and sources count as empty ones.  Every
    row is a document, repeated ones too; other columns are ignored; an empty table gives an empty
    report.  Equal values are ranked by the item's UTF-8 bytes.  The list of sources, whose square the
    report holds anyway, is sent to every task.
    """
    docs = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(count_terms, "lang string, source string, term string, count long, docs long")
    # Both groupings find a term's rows in one place, so they are moved once.
    terms = materialize(
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"),
            F.collect_list("source").alias("sources"), F.collect_list("count").alias("counts"),
        )
        .where(F.col("docs") >= fewest).drop("docs"),
        "divergence_terms",
    )
    kept = terms.groupBy("lang").agg(F.sum("lang_count").alias("total"), F.count("*").alias("terms"))
    used = _by_source(terms).groupBy("lang", "source").agg(F.sum("count").alias("used"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    size = F.coalesce("used", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))
    sizes = groups.select("lang", "source", size.alias("size")).union(kept.select("lang", F.lit(None), F.expr("total + 2 * terms")))
    sizes = materialize(sizes, "divergence_sizes", small=True)
    sources = sizes.where("source IS NOT NULL")
    sums = _pair_sums(terms, sources.toPandas())
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(_top_terms(terms, sizes, top))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence report over all documents."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
