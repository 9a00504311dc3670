"""Landing raw events as a date-partitioned table, and JSON Lines export.

Landing plan: the raw rows are range-partitioned on (UTC date, session,
time), which both balances the write (a hot day or session is split over
several tasks, small days share one) and already satisfies the clustering the
duplicate removal needs, so the collapse of collector repeats adds no second
shuffle.  Each task then writes files for one or a few dates only.
"""

from __future__ import annotations

import gzip
import itertools
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from shopfunnel.functions.numeric import clean_double
from shopfunnel.operators.events import utc_date, utc_instant
from shopfunnel.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Microsecond timestamps survive a JSON round trip only with an explicit pattern.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NO_EVENT_TIME = "no event time"
# A compressed file cannot be split, so one task reads it.
EXPORTED_ROWS = 1_000_000
_GZIP = b"\x1f\x8b"


def typed_events(raw: DataFrame) -> DataFrame:
    """Raw columns unchanged except NaN price as null, plus ``event_ts`` and ``utc_date``."""
    return raw.select(
        *[clean_double("price").alias("price") if c == "price" else F.col(c) for c in EVENT_COLUMNS],
        utc_instant().alias("event_ts"),
        utc_date().alias("utc_date"),
    )


def distinct_timed_events(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with an event time, typed, range-partitioned for a date-partitioned write."""
    timed = raw.where(F.col("timestamp_ms").isNotNull()).withColumn("_d", utc_date())
    # distinct on the raw columns: repartitioning by a subset of them keeps copies together
    collapsed = timed.repartitionByRange("_d", "session_id", "timestamp_ms").dropDuplicates([*EVENT_COLUMNS, "_d"])
    return typed_events(collapsed.drop("_d"))


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Distinct raw rows without an event time, with the reason."""
    return raw.where(F.col("timestamp_ms").isNull()).select(*EVENT_COLUMNS).distinct().withColumn(
        "reason", F.lit(NO_EVENT_TIME)
    )


def land_events(raw: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the event table partitioned by ``utc_date`` and the quarantine; return the table read back.

    Dates present in this input are replaced (dynamic partition overwrite), so
    a rerun over the same input leaves the same table and other dates stay.  The
    quarantine is kept in the same way by the date on which its rows were received.
    """
    spark = raw.sparkSession
    (
        distinct_timed_events(raw)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("utc_date")
        .parquet(table_dir)
    )
    (
        quarantined_events(raw)
        .withColumn("received_date", F.to_date("received_at"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("received_date")
        .parquet(quarantine_dir)
    )
    return read_landed(spark, table_dir)


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed event table with its columns in declared order."""
    schema = StructType([*EVENT_SCHEMA.fields, StructField("event_ts", TimestampType()), StructField("utc_date", DateType())])
    landed = spark.read.schema(schema).parquet(table_dir)
    return landed.select(*EVENT_COLUMNS, "event_ts", "utc_date")


def export_json(events: DataFrame, path: str) -> None:
    """Write events as gzipped JSON Lines, leaving null fields out of each object."""
    (
        events.write.mode("overwrite")
        .option("ignoreNullFields", True)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", EXPORTED_ROWS)
        .json(path)
    )


_JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "allowNonNumericNumbers": "true", "mode": "FAILFAST"}


def read_event_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines events under the declared event schema; absent fields are null."""
    return spark.read.schema(EVENT_SCHEMA).options(**_JSON_OPTIONS).json(path)


def array_elements(text: str) -> Iterator[str]:
    """The text of each element of a JSON array of objects; anything else raises ``ValueError``."""
    decode = json.JSONDecoder().raw_decode
    skip = re.compile(r"[ \t\n\r]*").match
    at = skip(text).end()
    if text[at : at + 1] != "[":
        raise ValueError("it does not start with an array")
    at = skip(text, at + 1).end()
    more = text[at : at + 1] != "]"
    while more:
        if text[at : at + 1] != "{":
            raise ValueError(f"no object at character {at}")
        _, end = decode(text, at)
        yield text[at:end]
        at = skip(text, end).end()
        more = text[at : at + 1] == ","
        if more:
            at = skip(text, at + 1).end()
        elif text[at : at + 1] != "]":
            raise ValueError(f"the array breaks off at character {at}")
    if skip(text, at + 1).end() != len(text):
        raise ValueError(f"text after the array at character {at + 1}")


def _file_elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                data = gzip.decompress(content) if content.startswith(_GZIP) else content
                elements = array_elements(data.decode("utf-8"))
                while part := list(itertools.islice(elements, 10_000)):
                    yield pd.DataFrame({"element": part})
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is not one JSON array of objects: {error}") from error


def read_event_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of event objects under the declared event schema; absent fields are null.

    Files may be gzipped.  An empty array gives no rows.  A file that is anything else fails the job, as
    does a missing path.  Such a file cannot be split: one task holds it in memory several times over, so
    dumps are best cut into files of some ten MB, and none may reach 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # a scan passes over files without any byte
    if len(files.inputFiles()) != files.select("path").count():
        raise ValueError(f"{path} holds an empty file, which is not one JSON array of objects")
    elements = files.mapInPandas(_file_elements, "element string")
    return elements.select(F.from_json("element", EVENT_SCHEMA, _JSON_OPTIONS).alias("event")).select("event.*")
