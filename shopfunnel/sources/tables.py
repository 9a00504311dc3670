"""Reading the input tables and locating the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopfunnel.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a file stream source.

    A stream source lists a folder, so the table's own name is given as a
    one-file glob: it matches the table whether it is one file or a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table under its declared schema, so an absent field reads as null."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``shop_events`` table."""
    return read_table(spark, data_dir, "shop_events")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir`` of the session.

    Falls back to the checkpoint folder set on the SparkContext.  Jobs write
    their tables and stream checkpoints below it, so it must be a folder every
    executor can reach; a session naming none is refused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder's path under the shared folder for one run of job ``name``; its first write creates it."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, small: bool = False) -> DataFrame:
    """Write ``df`` once to a new run folder and read it back, cutting its lineage.

    Used where one result feeds several branches whose filters Catalyst would
    otherwise push into separate copies of the upstream plan (so each branch
    would rescan the source).  ``small`` results are written as one file.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/data"
    (df.coalesce(1) if small else df).write.parquet(path)
    return spark.read.parquet(path)
