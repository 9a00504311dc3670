"""Merging the small files that continuous landing leaves in the event table.

The landing stream keeps a log of the files that it wrote, so they are neither
moved nor deleted.  Merged files lie in a folder of their own::

    data/run=<id>/utc_date=<date>/part=<n>/    the rows of small files
    replaced/run=<id>/                         the files that those rows came from

The list of replaced files is a single file and written last.  With it, the
run's merged files join the table and the files that they replace leave it, in
one step: a run stopped before has no effect, and a reader that planned its
query before still finds every file it needs.  Replaced files take up space
until the storage's retention rule removes them.  One compaction may run at a
time, beside any number of readers and the landing itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from shopfunnel.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shopfunnel.sources.tables import materialize, path_exists
from shopfunnel.streaming.events import folders_written_at_once

SMALL_BYTES = 128 * 2**20
# Files are gathered up to three times the small size, so a merged file takes two to four times of it.
GATHERED = 3

TABLE_COLUMNS = (*EVENT_COLUMNS, "event_ts", "utc_date")
_TABLE = StructType([*EVENT_SCHEMA.fields, StructField("event_ts", TimestampType()), StructField("utc_date", DateType())])
_MERGED = StructType([*_TABLE.fields]).add("run", "string").add("part", "integer")


def _outside(rows: DataFrame, files: list[str]) -> DataFrame:
    """Rows of other files than ``files``, which are left out when the scan is planned."""
    if not files:
        return rows
    listed = ", ".join("'" + f.replace("\\", "\\\\").replace("'", "\\'") + "'" for f in files)
    return rows.where(f"_metadata.file_path NOT IN ({listed})")


def _rows_with_files(spark: SparkSession, table_dir: str, merged_dir: str) -> DataFrame:
    """The table's rows, each with its file and the file's size."""
    columns = [*TABLE_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    replaced = []
    if path_exists(spark, f"{merged_dir}/replaced"):
        replaced = spark.read.schema("file string, run string").parquet(f"{merged_dir}/replaced").collect()
    files = [r["file"] for r in replaced]
    landed = _outside(spark.read.schema(_TABLE).parquet(table_dir), files).select(*columns)
    if not replaced:
        return landed
    merged = spark.read.schema(_MERGED).parquet(f"{merged_dir}/data").where(F.col("run").isin({r["run"] for r in replaced}))
    return landed.unionByName(_outside(merged, files).select(*columns))


def read_event_table(spark: SparkSession, table_dir: str, merged_dir: str) -> DataFrame:
    """Every landed event once, from merged files where there are any."""
    return _rows_with_files(spark, table_dir, merged_dir).select(*TABLE_COLUMNS)


def _files(spark: SparkSession, table_dir: str, merged_dir: str) -> DataFrame:
    """The table's files with their date, size and number of rows, which Parquet footers tell."""
    rows = _rows_with_files(spark, table_dir, merged_dir)
    return materialize(rows.groupBy("utc_date", "file", "bytes").agg(F.count("*").alias("row_count")), "event_files", small=True)


def _small_files(files: DataFrame, small_bytes: int) -> DataFrame:
    """Small files of dates that hold several, with the number of the merged file that takes each."""
    date = Window.partitionBy("utc_date")
    gathered = F.sum("bytes").over(date.orderBy("file"))
    return (
        files.where(F.col("bytes") < small_bytes)
        .select("*", F.count("*").over(date).alias("n"), F.floor(gathered / (GATHERED * small_bytes)).cast("int").alias("part"))
        .where("n > 1")
    )


def _merge(spark: SparkSession, table_dir: str, merged_dir: str, small: DataFrame, small_bytes: int) -> None:
    """Write the rows of ``small`` files to merged ones, then list the files replaced."""
    run = f"run={uuid.uuid4().hex}"
    parts = small.groupBy("utc_date", "part").agg(F.sum("row_count").alias("row_count"))
    # each merged file is written by a task of its own; the list of small files is short
    numbered = small.select("file", "part", (F.dense_rank().over(Window.orderBy("utc_date", "part")) - 1).alias("task"))
    rows = _rows_with_files(spark, table_dir, merged_dir).where(F.col("bytes") < small_bytes)
    merged = rows.join(F.broadcast(numbered), "file").repartitionById(parts.count(), "task").select(*TABLE_COLUMNS, "part")
    # a task has the rows of one folder, so it need not hold and sort them by folder
    with folders_written_at_once(spark):
        merged.write.partitionBy("utc_date", "part").parquet(f"{merged_dir}/data/{run}")
    written = spark.read.schema(_MERGED).parquet(f"{merged_dir}/data/{run}").groupBy("utc_date", "part").agg(F.count("*").alias("row_count"))
    if not parts.exceptAll(written).isEmpty():
        raise RuntimeError(f"merged files hold other rows than the files they replace: {merged_dir}/data/{run}")
    small.select("file").coalesce(1).write.parquet(f"{merged_dir}/replaced/{run}")


def compact_event_table(spark: SparkSession, table_dir: str, merged_dir: str, small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Merge files within each date until at most one of them is smaller than ``small_bytes``.

    ``table_dir`` is the table that the landing stream appends to; read it with
    :func:`read_event_table` from then on.  Files of at least that size, and dates with no
    more than one smaller file, stay as they are.  Returns each date's rows and its number
    of files before and after.  An empty table gives no rows.
    """
    before = files = _files(spark, table_dir, merged_dir)
    # Merged files compress better than their parts did, so they may be small again.
    while not (small := _small_files(files, small_bytes)).isEmpty():
        _merge(spark, table_dir, merged_dir, small, small_bytes)
        files = _files(spark, table_dir, merged_dir)
    counts = files.groupBy("utc_date").agg(F.sum("row_count").alias("row_count"), F.count("*").alias("files_after"))
    earlier = before.groupBy("utc_date").agg(F.count("*").alias("files_before"))
    return counts.join(earlier, "utc_date").select("utc_date", "row_count", "files_before", "files_after")
