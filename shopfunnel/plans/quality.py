"""Data-quality jobs: the default suite with its written report and summary,
the gate, single checks and the extended tracking-plan checks.

Run as a script to check a table folder and exit non-zero when a check fails::

    python -m shopfunnel.plans.quality <data_dir>
"""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.operators import quality as qa
from shopfunnel.operators.payloads import type_violations
from shopfunnel.operators.reports import default_period, report_daily_revenue
from shopfunnel.operators.silences import silent_tags as find_silences
from shopfunnel.plans.concurrent import run_all
from shopfunnel.sources.tables import read_events, read_table, run_dir
from shopfunnel.sources.warehouse import read_csv, write_csv

REPORT_COLUMNS = ("check", "level", "scope", "violations", "status", "critical", "detail")


@dataclass(frozen=True)
class SuiteRun:
    """Where a suite run wrote its report and summary, and the frames read back from them."""

    folder: str
    report: DataFrame
    summary: DataFrame

    def passed(self) -> bool:
        row = self.summary.select("passed").first()
        return bool(row and row["passed"])


def run_suite(events: DataFrame, out_dir: str) -> SuiteRun:
    """Run the default suite once over ``events`` and write its results under ``out_dir``.

    The suite rows (one per check) are computed in one pass and saved; the
    report (CSV with header) and the summary record (JSON) are derived from
    the saved rows, so the events are scanned once, and are written together.
    """
    spark = events.sparkSession
    qa.suite_rows(events).write.mode("overwrite").parquet(f"{out_dir}/suite_rows")
    saved = spark.read.parquet(f"{out_dir}/suite_rows")
    report = saved.orderBy("suite_order").select(*REPORT_COLUMNS)
    summary = qa.summarize(saved)
    run_all(
        {
            "report": lambda: write_csv(report, f"{out_dir}/report", single_file=True),
            "summary": lambda: summary.coalesce(1).write.mode("overwrite").json(f"{out_dir}/summary"),
        }
    )
    return SuiteRun(
        out_dir,
        spark.read.parquet(f"{out_dir}/suite_rows").orderBy("suite_order").select(*REPORT_COLUMNS),
        spark.read.schema(summary.schema).json(f"{out_dir}/summary"),
    )


def audit_tracking_plan(events: DataFrame, pushes: DataFrame, plan: DataFrame) -> DataFrame:
    """Every check of events and tag pushes against the tracking plan: ``(check, event_name, parameter, violations, status)``.

    Checks without a parameter or event of their own say ``all``.  Events whose exact name the plan
    lacks are listed one by one.
    """
    every = F.lit("all")
    unplanned = events.groupBy("event_name").agg(F.count("*").alias("violations")).join(plan.select("event_name").distinct(), "event_name", "left_anti")
    parts = {
        "qa_required_params": qa.required_params_check(events, qa.required_parameters(plan)),
        "qa_contract_types": type_violations(pushes, plan),
        "qa_contract_values": qa.contract_values(events).select(every.alias("event_name"), F.col("rule").alias("parameter"), "violations"),
        "qa_precedence": qa.precedence(events).withColumn("parameter", every),
        "qa_single_session_start": qa.single_session_start(events).select(F.lit("session_start").alias("event_name"), every.alias("parameter"), "violations"),
        "unplanned_events": unplanned.withColumn("parameter", every),
    }
    status = F.when(F.col("violations") == 0, "PASS").otherwise("FAIL").alias("status")
    rows = [part.select(F.lit(check).alias("check"), "event_name", "parameter", "violations", status) for check, part in parts.items()]
    return functools.reduce(DataFrame.union, rows)


def write_audit(audit: DataFrame, path: str) -> DataFrame:
    """Write the audit as one CSV file with header and read it back."""
    write_csv(audit.orderBy("check", "event_name", "parameter"), path, single_file=True)
    return read_csv(audit.sparkSession, path, audit.schema)


def tracking_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and tag pushes against the whole tracking plan, also written as CSV."""
    tables = [read_table(spark, data_dir, name) for name in ("shop_events", "tag_pushes", "tracking_plan")]
    return write_audit(audit_tracking_plan(*tables), run_dir(spark, "tracking_plan_audit"))


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default 17-check report of the event table, written with its summary to a new run folder."""
    return run_suite(read_events(spark, data_dir), run_dir(spark, "quality_suite")).report


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the default suite."""
    return qa.quality_summary(read_events(spark, data_dir))


def qa_gate(spark: SparkSession, data_dir: str, allow_missing: bool = False) -> DataFrame:
    """The event table when every default check passes; raises naming the failed checks otherwise."""
    events = read_events(spark, data_dir)
    run = run_suite(events, run_dir(spark, "quality_gate"))
    return qa.quality_gate(events, run.summary, allow_missing, report=run.report)


def _column(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return qa.column_check(read_events(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"The {name} column check; empty when its scope event has no rows."
    return job


qa_event_name = _column("qa_event_name")
qa_session_id = _column("qa_session_id")
qa_user_id = _column("qa_user_id")
qa_timestamp = _column("qa_timestamp")
qa_device = _column("qa_device")
qa_price = _column("qa_price")
qa_currency = _column("qa_currency")
qa_quantity = _column("qa_quantity")
qa_cart_value = _column("qa_cart_value")
qa_revenue = _column("qa_revenue")
qa_transaction_id = _column("qa_transaction_id")


def qa_unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids used by more than one purchase."""
    return qa.unique_transactions(read_events(spark, data_dir))


def qa_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose funnel steps go backwards in time."""
    return qa.event_order(read_events(spark, data_dir))


def qa_purchase_has_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a purchase and no checkout."""
    return qa.purchase_has_checkout(read_events(spark, data_dir))


def qa_checkout_has_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a checkout and no add-to-cart."""
    return qa.checkout_has_cart(read_events(spark, data_dir))


def qa_revenue_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose revenue is not cart value plus shipping plus tax."""
    return qa.revenue_identity(read_events(spark, data_dir))


def qa_stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel events absent from the table."""
    return qa.stage_coverage(read_events(spark, data_dir))


def qa_single_session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions without exactly one session start."""
    return qa.single_session_start(read_events(spark, data_dir))


def qa_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel events with no prerequisite at or before them in their session."""
    return qa.precedence(read_events(spark, data_dir))


def qa_contract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the tracking plan's value rules outside the default suite."""
    return qa.contract_values(read_events(spark, data_dir))


def qa_required_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required (event, parameter) of the tracking plan, rows missing it."""
    required = qa.required_parameters(read_table(spark, data_dir, "tracking_plan"))
    return qa.required_params_check(read_events(spark, data_dir), required)


def qa_zero_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the default period without purchase revenue."""
    start, end = default_period()
    daily = report_daily_revenue(read_events(spark, data_dir), start, end)
    return qa.zero_revenue_days(daily, start.isoformat(), end.isoformat())


def silent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each event's tag fired nothing on a device although visitors were active."""
    return find_silences(read_events(spark, data_dir), *default_period())


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: python -m shopfunnel.plans.quality <data_dir>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("shopfunnel-quality").getOrCreate()
    run = run_suite(read_events(spark, args[0]), run_dir(spark, "quality_suite"))
    run.report.show(truncate=False)
    failed = run.report.where(F.col("status") == "FAIL").count()
    print(f"report and summary written to {run.folder}")
    return 0 if failed == 0 else 1


if __name__ == "__main__":
    raise SystemExit(main())
