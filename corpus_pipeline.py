"""A training corpus from raw documents: drop toxic and low-quality texts, keep one of each group of near copies, pack the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.near_copies import near_copy_components
from shopfunnel.llm.packing import pack_documents, read_buckets, word_vocabulary, write_buckets
from shopfunnel.llm.quality_rules import fit_rules, quality_verdict
from shopfunnel.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from shopfunnel.sources.tables import materialize, run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity_score(model) < THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, calibrated on ``labels``."""
    rules = fit_rules(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality_verdict(rules)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least id of each group of near copies.

    Rows that share an id but not their text are documents of their own; of rows
    that share both, one stays.
    """
    # near_copy_components doubles its ids, so two bits of the hash stay free.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).alias("row"))
    groups = near_copy_components(rows, "row").select(F.col("doc_id").alias("row"), "component_id").distinct()
    groups = materialize(groups.join(rows.select("row", "doc_id").distinct(), "row"), "near_copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    removed = groups.join(first.select("first.row"), "row", "left_anti").select("row")
    return rows.join(removed, "row", "left_anti").dropDuplicates(["row"]).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as power-of-two token sequences: the ids, and their CRC-32 to check them by."""
    return pack_documents(docs, word_vocabulary()).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder and reading it back.

    The packed pieces, the last result, are in one folder per sequence length.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = f"{run_dir(spark, 'corpus')}/{name}"
        result = stage(spark, docs, data_dir)
        if stage is pack:
            write_buckets(result, path)
            docs = read_buckets(spark, path, result.schema)
        else:
            result.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
