"""Event preparation jobs: period and dimension filters, projection, stage labels,
purchase deduplication and order totals; and the event timing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfunnel.operators import arrivals as ar
from shopfunnel.operators import events as ev
from shopfunnel.operators.reports import DEFAULT_AS_OF
from shopfunnel.schema import STAGE_NAMES
from shopfunnel.sources.event_files import export_json, land_events, read_event_json
from shopfunnel.sources.tables import read_events, run_dir


def filter_period(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days_back: int = 90) -> DataFrame:
    """Events whose UTC date lies in the 91-date period ending at ``as_of``."""
    return ev.filter_period(read_events(spark, data_dir), as_of, days_back)


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel events of desktop and mobile sessions from Organic Search."""
    return ev.filter_dimensions(
        read_events(spark, data_dir),
        event_name=list(STAGE_NAMES),
        device_category=["desktop", "mobile"],
        traffic_source="Organic Search",
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common event fields with the UTC instant and date."""
    return ev.normalize_events(read_events(spark, data_dir))


def label_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event name with its stage ordinal, label and row count."""
    return ev.label_stages(read_events(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session cart value, units, tax, shipping and order total."""
    return ev.order_totals(read_events(spark, data_dir))


def dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with only the first purchase of each transaction id."""
    return ev.dedup_purchases(read_events(spark, data_dir))


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw events as a typed table partitioned by UTC date, repeats collapsed, untimed rows quarantined."""
    out = run_dir(spark, "ingest_event_files")
    return land_events(read_events(spark, data_dir), f"{out}/events", f"{out}/quarantine")


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as JSON Lines without null fields and read them back under the event schema."""
    path = f"{run_dir(spark, 'export_events_json')}/events"
    export_json(read_events(spark, data_dir), path)
    return read_event_json(spark, path)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date, events by how long after their event time the collector received them."""
    return ar.late_arrivals(read_events(spark, data_dir))


def event_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, events whose client-tagged date is not the UTC date of their time."""
    return ar.event_date_mismatch(read_events(spark, data_dir))
