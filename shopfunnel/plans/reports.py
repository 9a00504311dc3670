"""Report, load and dashboard jobs.

Two ways fill the four report tables: decoding the rows pulled from the hosted
analytics service (:func:`load_api_reports`) or computing the same reports
from events (:func:`build_report_tables`).  Both load declared, commented
tables in one namespace, back each up as CSV and return a load manifest; the
marts and views read those tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.operators import marts as mt
from shopfunnel.operators import reports as rp
from shopfunnel.operators.mart_views import mart_definitions
from shopfunnel.operators.requests import SHOP_REQUESTS, answer_requests
from shopfunnel.plans.concurrent import run_all
from shopfunnel.schema import REPORT_NAMES, REPORT_TABLE_SCHEMAS, STAGE_NAMES
from shopfunnel.sources import warehouse as wh
from shopfunnel.sources.api_reports import cast_metrics as cast_metric_rows
from shopfunnel.sources.api_reports import decode_reports, latest_runs, metric_parse_failures
from shopfunnel.sources.tables import read_events, read_table, run_dir

DATABASE = "shop_analytics"
MART_NAMES = (
    "mart_funnel_conversion",
    "mart_channel_performance",
    "mart_daily_revenue",
    "mart_device_kpis",
    "mart_executive_summary",
)


def _period(as_of: str = rp.DEFAULT_AS_OF, days_back: int = 90) -> tuple[dt.date, dt.date]:
    return rp.default_period(as_of, days_back)


# Reports computed from events.


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users and sessions per UTC day and channel over the funnel events of the period."""
    start, end = _period()
    return rp.run_report(
        read_events(spark, data_dir),
        ["utc_date", "traffic_source"],
        ["eventCount", "totalUsers", "sessions"],
        start,
        end,
        F.col("event_name").isin(list(STAGE_NAMES)),
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of the period."""
    return rp.session_facts(read_events(spark, data_dir), *_period())


def report_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per funnel event, channel and device over the period."""
    return rp.report_funnel_events(read_events(spark, data_dir), *_period())


def report_session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session metrics per channel and device over the period."""
    return rp.report_session_overview(rp.session_facts(read_events(spark, data_dir), *_period()))


def report_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and order value per day of the period."""
    return rp.report_daily_revenue(read_events(spark, data_dir), *_period())


def report_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session metrics per device and operating system over the period."""
    return rp.report_device_breakdown(rp.session_facts(read_events(spark, data_dir), *_period()))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and sessions per day and channel."""
    return rp.approx_daily_users(read_events(spark, data_dir), *_period())


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's standing report requests over the period, one row per report row and metric."""
    return answer_requests(read_events(spark, data_dir), SHOP_REQUESTS, *_period())


# Pulled report rows.


def cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric text of the pulled report rows with its parsed value."""
    return cast_metric_rows(read_table(spark, data_dir, "api_report_rows"))


def _pulled(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return decode_reports(read_table(spark, data_dir, "api_report_rows"))


def mart_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.mart_funnel_conversion(_pulled(spark, data_dir)["funnel_events"])


def mart_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.mart_channel_performance(_pulled(spark, data_dir)["session_overview"])


def mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.mart_daily_revenue(_pulled(spark, data_dir)["daily_revenue"])


def mart_device_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.mart_device_kpis(_pulled(spark, data_dir)["device_breakdown"])


def _executive(tables: Mapping[str, DataFrame]) -> DataFrame:
    kpis = mt.mart_device_kpis(tables["device_breakdown"])
    return mt.mart_executive_summary(tables["daily_revenue"], tables["session_overview"], kpis)


def mart_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _executive(_pulled(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report funnel per stage and device over all channels."""
    return mt.funnel_by_device(_pulled(spark, data_dir)["funnel_events"])


def channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.channel_rollup(_pulled(spark, data_dir)["session_overview"])


def ratio_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.ratio_status(_executive(_pulled(spark, data_dir)))


# Loading.


def load_reports(
    tables: Mapping[str, DataFrame],
    database: str,
    backup_dir: str,
    period_ends: Mapping[str, object],
    mode: str = "truncate",
    folder: str | None = None,
) -> DataFrame:
    """Load report frames into ``database`` under the declared schemas, back each up as CSV
    named ``<table>_<period end>``, and return the load manifest.

    With a ``folder`` the tables' files are in it, one folder per report, where marts published over
    them (:func:`report_files`) and later programs find them.  The backup is written from the loaded table, so each report is computed once.
    """
    spark = next(iter(tables.values())).sparkSession
    wh.warehouse_database(spark, database)

    def load(name: str):
        def job() -> tuple[int, dt.date | None]:
            full = f"{database}.{name}"
            result = wh.load_table(tables[name], full, REPORT_TABLE_SCHEMAS[name], mode, folder and f"{folder}/{name}")
            loaded = spark.table(full)
            wh.write_csv_snapshot(loaded, backup_dir, name, period_ends[name])
            return result.table_rows, loaded.agg(F.max("extraction_date")).first()[0]

        return job

    # the four tables are independent, so they load at the same time
    done = run_all({name: load(name) for name in REPORT_NAMES})
    counts = {name: done[name][0] for name in REPORT_NAMES}
    dates = {name: done[name][1] for name in REPORT_NAMES}
    return wh.manifest_frame(spark, counts, dates)


def _load_pulled(spark: SparkSession, data_dir: str, database: str = DATABASE, folder: str | None = None) -> tuple[DataFrame, str]:
    rows = read_table(spark, data_dir, "api_report_rows")
    out = run_dir(spark, "load_api_reports")
    latest = latest_runs(rows)
    # the four latest runs' period ends name the backups: one row per report
    ends = {r["report_name"]: r["end"] for r in latest.groupBy("report_name").agg(F.max("date_range_end").alias("end")).collect()}
    metric_parse_failures(latest).coalesce(1).write.mode("overwrite").json(f"{out}/metric_parse_failures")
    tables = decode_reports(rows)
    manifest = load_reports(tables, database, out, {n: ends.get(n) for n in REPORT_NAMES}, folder=folder)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest"), database


def load_api_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest pulled run of each report, load the four tables and return the manifest."""
    return _load_pulled(spark, data_dir)[0]


def build_report_tables(
    spark: SparkSession, data_dir: str, as_of: str = rp.DEFAULT_AS_OF, database: str = DATABASE
) -> DataFrame:
    """Compute the four reports from events for the period ending ``as_of``, load them and return the manifest.

    Session facts are written once to the run folder and read back by both
    session-grained reports, so the event table is aggregated by session once.
    """
    start, end = _period(as_of)
    events = read_events(spark, data_dir)
    out = run_dir(spark, "build_report_tables")
    rp.session_facts(events, start, end).write.parquet(f"{out}/session_facts")
    facts = spark.read.parquet(f"{out}/session_facts")
    tables = rp.event_reports(events, start, end, as_of, facts)
    manifest = load_reports(tables, database, out, {n: as_of for n in REPORT_NAMES})
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def qa_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After loading the pulled reports, compare each table's row count with its manifest entry."""
    manifest, database = _load_pulled(spark, data_dir)
    return wh.load_counts(manifest, {n: f"{database}.{n}" for n in REPORT_NAMES})


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four loads of the device breakdown into a new empty table: truncate, append, only-if-empty, truncate."""
    start, end = _period()
    facts = rp.session_facts(read_events(spark, data_dir), start, end)
    frame = rp.stamp_lineage(rp.report_device_breakdown(facts), end)
    out = run_dir(spark, "load_table")
    frame.write.parquet(f"{out}/device_breakdown_input")
    frame = spark.read.parquet(f"{out}/device_breakdown_input")
    database = wh.warehouse_database(spark, f"load_{out.rsplit('/', 1)[-1]}")
    table = f"{database}.device_breakdown"
    steps = []
    for step, mode in enumerate(("truncate", "append", "only_if_empty", "truncate"), start=1):
        r = wh.load_table(frame, table, REPORT_TABLE_SCHEMAS["device_breakdown"], mode)
        steps.append((step, mode, r.status, r.table_rows))
    return spark.createDataFrame(steps, "step int, mode string, status string, table_rows bigint")


def write_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the daily revenue report as CSV named after its period end, and read it back."""
    start, end = _period()
    report = rp.report_daily_revenue(read_events(spark, data_dir), start, end)
    path = wh.write_csv_snapshot(report, run_dir(spark, "csv_snapshot"), "daily_revenue", end)
    return wh.read_csv_snapshot(spark, path, report.schema)


# Dashboard views.

FIGURE_KEYS = ("event_date", "stage", "traffic_source", "device_category")


def report_files(folder: str) -> dict[str, str]:
    """The report tables loaded below ``folder``, as SQL relations that need no catalog."""
    return {name: f"parquet.`{folder}/{name}`" for name in REPORT_NAMES}


def publish_marts(spark: SparkSession, tables: Mapping[str, str], folder: str | None = None) -> DataFrame:
    """Create the five mart views over ``tables`` (SQL relations by report name), replacing earlier ones, and count their rows.

    With a ``folder`` their definitions are also kept there, for :func:`open_marts` in any later program.
    """
    definitions = mart_definitions(tables)
    wh.publish_views(spark, definitions)
    if folder:
        rows = [(place, name, statement) for place, (name, statement) in enumerate(definitions.items())]
        spark.createDataFrame(rows, "place int, name string, statement string").coalesce(1).write.mode("overwrite").json(folder)
    return wh.view_counts(spark, MART_NAMES)


def open_marts(spark: SparkSession, folder: str) -> None:
    """Create the mart views whose definitions are kept in ``folder``; they show the report tables as they are now."""
    kept = spark.read.schema("place int, name string, statement string").json(folder).orderBy("place").collect()
    wh.publish_views(spark, {r.name: r.statement for r in kept})


def mart_figures(spark: SparkSession) -> DataFrame:
    """Every figure of the five mart views: the mart, the row it belongs to, the metric and its value."""
    out = None
    for name in MART_NAMES:
        mart = spark.table(name)
        keys = [(F.col(k) if k in mart.columns else F.lit(None)).cast("date" if k == "event_date" else "string").alias(k) for k in FIGURE_KEYS]
        metrics = [c for c, kind in mart.dtypes if kind in ("bigint", "double")]
        figures = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        rows = mart.select(F.lit(name).alias("mart"), *keys, figures)
        out = rows if out is None else out.unionByName(rows)
    return out


def publish_dashboard_marts(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    """Load the pulled reports, publish the five mart views over the loaded tables and count their rows."""
    _, database = _load_pulled(spark, data_dir, database)
    return publish_marts(spark, {n: f"`{database}`.{n}" for n in REPORT_NAMES})


def publish_lasting_marts(spark: SparkSession, data_dir: str, database: str = f"{DATABASE}_lasting") -> DataFrame:
    """Load the pulled reports, publish marts that outlive the program, and return every figure as another session reads it."""
    folder = run_dir(spark, "lasting_marts")
    _load_pulled(spark, data_dir, database, f"{folder}/reports")
    publish_marts(spark, report_files(f"{folder}/reports"), f"{folder}/marts")
    later = spark.newSession()
    open_marts(later, f"{folder}/marts")
    mart_figures(later).coalesce(1).write.parquet(f"{folder}/figures")
    return spark.read.parquet(f"{folder}/figures")
