"""Structured Streaming forms of landing, validation, purchase deduplication and running counts.

Every stream reads its source under a declared schema and writes through a
checkpointed sink, so a stopped job resumes where it left off without losing
or repeating rows:

* appends go to file sinks, whose commit log makes output exactly-once;
* running aggregates (daily revenue, funnel counts) are bounded by days or
  devices x stages, and each micro-batch replaces the result folder with the
  complete result (an idempotent write, safe to replay);
* purchase deduplication writes each micro-batch to folders of its own, by the
  date of receipt.  The purchases received within 7 days of the new ones are its
  state, so a late purchase is compared like any other and never dropped for
  being late, and no micro-batch lists or reads older folders.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopfunnel.functions.numeric import MONEY, money
from shopfunnel.functions.stages import stage_order
from shopfunnel.operators.events import utc_date, utc_instant
from shopfunnel.operators.quality import missing_params_column
from shopfunnel.schema import EVENT_COLUMNS, EVENT_SCHEMA, STAGE_NAMES
from shopfunnel.sources.event_files import typed_events
from shopfunnel.sources.tables import path_exists

DEDUP_DAYS = 7
# Files a writing task keeps open; rows of further folders are sorted first.
OPEN_FILES = 100
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

VALIDATED_COLUMNS = ("event_name", "session_id", "user_pseudo_id", "device_category", "timestamp_ms", "transaction_id", "received_at")
PURCHASE_COLUMNS = ("transaction_id", "session_id", "user_pseudo_id", "device_category", "timestamp_ms", "revenue", "received_at")
PURCHASE_SCHEMA = T.StructType([EVENT_SCHEMA[c] for c in PURCHASE_COLUMNS])


def read_event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Event files under ``path`` as a stream, under the declared event schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Block until a query started with an ``availableNow`` trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Landing.


def landed_stream(events: DataFrame) -> DataFrame:
    """Timed rows, NaN price as null, with ``event_ts`` and ``utc_date``; no deduplication."""
    return typed_events(events.where(F.col("timestamp_ms").isNotNull()))


@contextlib.contextmanager
def folders_written_at_once(spark: SparkSession) -> Iterator[None]:
    """Tasks that write within keep a file open for each folder, where they would else sort their rows by folder in memory."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start_ingest(events: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Append timed rows to ``table_dir`` partitioned by ``utc_date``, and untimed rows to the quarantine."""
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    table = (
        landed_stream(events)
        .writeStream.format("parquet")
        .partitionBy("utc_date")
        .option("path", table_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/table")
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        events.where(F.col("timestamp_ms").isNull())
        .withColumn("reason", F.lit("no event time"))
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [table, quarantine]


# Validation.


def validated_stream(events: DataFrame, required: list[tuple[str, str, int]]) -> DataFrame:
    """Each row with its UTC instant, the required parameters it lacks (plan order) and a validity flag."""
    missing = missing_params_column(required, EVENT_COLUMNS)
    return events.select(
        *VALIDATED_COLUMNS,
        utc_instant().alias("event_ts"),
        missing.alias("missing_params"),
    ).withColumn("valid", F.size("missing_params") == 0)


def start_validation(events: DataFrame, required, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Write validated rows to a file sink partitioned by ``valid``."""
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    return (
        validated_stream(events, required)
        .writeStream.format("parquet")
        .partitionBy("valid")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


# Purchase deduplication.


def earliest_received(purchases: DataFrame) -> DataFrame:
    """The copy of each transaction id received first (nulls last).

    Copies are reduced before the shuffle, so no task holds all copies of a frequent id.
    """
    order = F.struct(F.col("received_at").isNull(), F.col("received_at"), F.struct(*PURCHASE_COLUMNS).alias("row"))
    return purchases.groupBy("transaction_id").agg(F.min(order).alias("first")).select("first.row.*")


def unseen_purchases(purchases: DataFrame, written: DataFrame | None) -> DataFrame:
    """Purchases without an id, and the first copy of each id that ``written`` has not within 7 days of it.

    A copy without a time of receipt counts as within the 7 days.
    """
    firsts = earliest_received(purchases.where("transaction_id is not null"))
    if written is not None:
        window = F.expr(f"interval {DEDUP_DAYS} days")
        seen = written.select(F.col("transaction_id").alias("seen_id"), F.col("received_at").alias("seen_at"))
        apart = (F.col("seen_at") < F.col("received_at") - window) | (F.col("seen_at") > F.col("received_at") + window)
        firsts = firsts.join(seen, (F.col("transaction_id") == F.col("seen_id")) & ~F.coalesce(apart, F.lit(False)), "left_anti")
    return purchases.where("transaction_id is null").unionByName(firsts)


def purchases_near(purchases: DataFrame, out_dir: str, before: int) -> DataFrame | None:
    """What micro-batches below ``before`` wrote that may be copies of ``purchases``; None when there is nothing.

    Only the folders of dates within 7 days of the new purchases' receipt are listed, and that of
    purchases without such a time.  If a new purchase has none, all are.
    """
    spark = purchases.sparkSession
    received = F.unix_micros("received_at")
    span = purchases.agg(F.min(received).alias("a"), F.max(received).alias("b"), F.count_if(received.isNull()).alias("untimed")).first()
    folders = [out_dir]
    if span.a is not None and not span.untimed:
        day = 86_400_000_000
        dates = range(span.a // day - DEDUP_DAYS, span.b // day + DEDUP_DAYS + 1)
        folders = [f"{out_dir}/received_date={d}" for d in [NO_DATE, *(dt.date(1970, 1, 1) + dt.timedelta(days=n) for n in dates)]]
    found = [f for f in folders if path_exists(spark, f)]
    if not found:
        return None
    schema = T.StructType([*PURCHASE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).option("basePath", out_dir).parquet(*found).where(F.col("batch") < before)


def start_dedup(events: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Write each purchase once into ``out_dir``, by the UTC date of receipt and micro-batch.

    A micro-batch repeated after a stop replaces what it had written, so none is lost or written twice.
    """
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    purchases = events.where(F.col("event_name") == "purchase").select(*PURCHASE_COLUMNS)

    def write(batch: DataFrame, number: int) -> None:
        new = unseen_purchases(batch, purchases_near(batch, out_dir, number) if number else None)
        new = new.withColumns({"received_date": utc_date(F.unix_millis("received_at")), "batch": F.lit(number)})
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("received_date", "batch").parquet(out_dir)

    return purchases.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


# Running aggregates.


def daily_revenue_stream(purchases: DataFrame) -> DataFrame:
    """Running revenue (exact, 2 places) and transactions per UTC day of timed purchases."""
    timed = purchases.where(F.col("timestamp_ms").isNotNull())
    g = timed.groupBy(utc_date().alias("event_date")).agg(
        F.sum(F.coalesce(money("revenue"), F.lit(0).cast(MONEY))).alias("rev"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return g.select("event_date", F.round("rev", 2).cast("double").alias("total_revenue"), "transactions")


def funnel_count_stream(events: DataFrame) -> DataFrame:
    """Running event counts per device and funnel stage."""
    funnel = events.where(F.col("event_name").isin(list(STAGE_NAMES)))
    g = funnel.groupBy("device_category", F.col("event_name").alias("stage")).agg(F.count(F.lit(1)).alias("events"))
    return g.select("device_category", stage_order("stage").alias("stage_order"), "stage", "events")


def start_complete(result: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Keep ``out_dir`` holding the complete current result of a bounded streaming aggregate."""
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
