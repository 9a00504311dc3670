"""Stream jobs run to the end of their available input, then read back from their sinks.

Each run gets a new folder under the shared folder for its checkpoints and
outputs.  Started again with the same folders, a job resumes from its
checkpoints and processes only input it has not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfunnel.operators.quality import required_parameters
from shopfunnel.schema import EVENT_COLUMNS
from shopfunnel.sources.tables import read_table, run_dir, stream_path
from shopfunnel.streaming import events as st


def ingest_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Land the event files under ``source`` into ``out``/events (by UTC date) and ``out``/quarantine."""
    stream = st.read_event_stream(spark, source, files_per_trigger)
    with st.folders_written_at_once(spark):
        for q in st.start_ingest(stream, f"{out}/events", f"{out}/quarantine", f"{out}/checkpoints"):
            st.run_to_end(q)
    return spark.read.parquet(f"{out}/events")


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving events, with all their columns, into the date-partitioned event table."""
    landed = ingest_stream(spark, stream_path(data_dir, "shop_events"), run_dir(spark, "stream_ingest_events"))
    return landed.select(*EVENT_COLUMNS, "event_ts", "utc_date")


def validate_stream(spark: SparkSession, source: str, plan: DataFrame, out: str) -> DataFrame:
    required = required_parameters(plan)
    stream = st.read_event_stream(spark, source)
    with st.folders_written_at_once(spark):
        st.run_to_end(st.start_validation(stream, required, f"{out}/validated", f"{out}/checkpoints"))
    validated = spark.read.parquet(f"{out}/validated")
    # partition values are text in the folder names
    return validated.select(*st.VALIDATED_COLUMNS, "event_ts", "missing_params", validated["valid"].cast("boolean").alias("valid"))


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arriving events to valid or rejected by the tracking plan's required parameters."""
    plan = read_table(spark, data_dir, "tracking_plan")
    return validate_stream(spark, stream_path(data_dir, "shop_events"), plan, run_dir(spark, "stream_validate_events"))


def dedup_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Drain the event files under ``source`` into ``out``/purchases, each purchase once, and read them back."""
    stream = st.read_event_stream(spark, source, files_per_trigger)
    st.run_to_end(st.start_dedup(stream, f"{out}/purchases", f"{out}/checkpoints/dedup"))
    return spark.read.parquet(f"{out}/purchases").select(*st.PURCHASE_COLUMNS)


def stream_dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase transaction once from the arriving events; purchases without an id pass."""
    return dedup_stream(spark, stream_path(data_dir, "shop_events"), run_dir(spark, "stream_dedup_purchases"))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily revenue over the deduplicated purchase stream."""
    out = run_dir(spark, "stream_daily_revenue")
    dedup_stream(spark, stream_path(data_dir, "shop_events"), out)
    purchases = spark.readStream.schema(st.PURCHASE_SCHEMA).parquet(f"{out}/purchases")
    result = st.daily_revenue_stream(purchases)
    st.run_to_end(st.start_complete(result, f"{out}/daily_revenue", f"{out}/checkpoints/revenue"))
    return spark.read.parquet(f"{out}/daily_revenue")


def stream_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running event counts per device and funnel stage."""
    out = run_dir(spark, "stream_funnel_counts")
    stream = st.read_event_stream(spark, stream_path(data_dir, "shop_events"))
    st.run_to_end(st.start_complete(st.funnel_count_stream(stream), f"{out}/funnel_counts", f"{out}/checkpoints"))
    return spark.read.parquet(f"{out}/funnel_counts")
