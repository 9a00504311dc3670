"""Whole jobs: the gated funnel-and-friction job and the daily refresh.

Both write every result under a new run folder in the shared folder and pass
results from step to step through those files, so a lost executor costs at
most the current step and no step's lineage reaches back to the raw scan.

Run from the command line::

    python -m shopfunnel.plans.daily <data_dir> [--no-gate]
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfunnel.operators import friction as fr
from shopfunnel.operators import funnel as fn
from shopfunnel.operators import quality as qa
from shopfunnel.operators import reports as rp
from shopfunnel.plans.concurrent import run_all
from shopfunnel.plans.payloads import land_pushes
from shopfunnel.plans.quality import audit_tracking_plan, run_suite, write_audit
from shopfunnel.plans.reports import DATABASE, load_reports, publish_marts, report_files
from shopfunnel.schema import REPORT_NAMES
from shopfunnel.sources.api_reports import decode_reports, latest_runs
from shopfunnel.sources.event_files import land_events, read_landed
from shopfunnel.sources.tables import read_events, read_table, run_dir
from shopfunnel.sources.warehouse import read_csv, write_csv

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("device_category", T.StringType()),
        T.StructField("stage_order", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("step_rate_pct", T.DoubleType()),
        T.StructField("cumulative_rate_pct", T.DoubleType()),
        T.StructField("drop_off", T.LongType()),
    ]
)


def _csv(df: DataFrame, path: str) -> None:
    write_csv(df, path, single_file=True)


def friction_outputs(events: DataFrame, playbook: DataFrame, out_dir: str) -> DataFrame:
    """Funnel metrics as CSV, then gaps, revenue, recommendations and insights from the CSV read back.

    The metrics are a few rows per device, so the friction steps after the
    CSV are small; only the first step reads the events.
    """
    spark = events.sparkSession
    _csv(fn.funnel_metrics(events), f"{out_dir}/funnel_metrics")
    metrics = read_csv(spark, f"{out_dir}/funnel_metrics", METRICS_SCHEMA)
    recommendations = fr.friction_recommendations(metrics, playbook)

    def json_file(df: DataFrame, name: str):
        return lambda: df.coalesce(1).write.mode("overwrite").json(f"{out_dir}/{name}")

    # the four outputs only read the metrics CSV, so they are written at the same time
    run_all(
        {
            "friction_gaps": lambda: _csv(fr.friction_gaps(metrics), f"{out_dir}/friction_gaps"),
            "friction_revenue": lambda: _csv(fr.friction_revenue(metrics), f"{out_dir}/friction_revenue"),
            "friction_recommendations": json_file(recommendations, "friction_recommendations"),
            "insights": json_file(fr.friction_insights(metrics, playbook), "insights"),
        }
    )
    return spark.read.schema(recommendations.schema).json(f"{out_dir}/friction_recommendations").orderBy("rank")


def funnel_friction_job(spark: SparkSession, data_dir: str, enforce_gate: bool = True) -> DataFrame:
    """Gate on data quality, then publish the device funnel, its frictions and the insight record.

    With ``enforce_gate`` a failed quality verdict raises before anything is
    written.  Returns the ranked recommendations.
    """
    events = read_events(spark, data_dir)
    if enforce_gate:
        # one row a check, held in memory until the verdict is known
        suite = qa.suite_rows(events)
        suite = spark.createDataFrame(suite.collect(), suite.schema)
        qa.quality_gate(events, qa.summarize(suite), report=suite)
    out = run_dir(spark, "funnel_friction_job")
    return friction_outputs(events, read_table(spark, data_dir, "friction_playbook"), f"{out}/results")


def funnel_friction_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel-and-friction job with the quality gate overridden, to review frictions on data that fails checks."""
    return funnel_friction_job(spark, data_dir, enforce_gate=False)


LOG_SCHEMA = "step int, name string, status string, rows bigint, seconds double, output string"
STEPS = (
    "land_events",
    "flatten_tag_pushes",
    "quality_suite",
    "tracking_plan",
    "quality_gate",
    "load_api_reports",
    "build_report_tables",
    "publish_marts",
    "funnel_friction",
)
# A step's status, rows and output place.
Outcome = tuple[str, int | None, str]


def daily_refresh(spark: SparkSession, data_dir: str, enforce_gate: bool = True, as_of: str = rp.DEFAULT_AS_OF) -> DataFrame:
    """The daily flow, returning one log row per step.

    1 land events, 2 flatten tag pushes, 3 quality suite, 4 tracking-plan
    audit, 5 gate, 6 load the pulled reports, 7 compute and load the reports from
    events, 8 publish the marts, 9 funnel, friction and insights.  Both checks read
    the events as they came, since landing sets untimed rows and repeats aside.
    Tracking-plan breaches are reported, not gated.  With ``enforce_gate`` a failed
    quality verdict stops the flow after step 5 (later steps are logged as
    skipped); without it the verdict is logged and the flow goes on.

    Steps that read nothing of one another run at the same time: 1 to 4, then 6, 7
    and 9, then 8.  Each step's ``seconds`` are from its own start to its end.
    """
    out = run_dir(spark, "daily_refresh")
    raw = read_events(spark, data_dir)
    pushes = read_table(spark, data_dir, "tag_pushes")

    def timed(step: Callable[[], Outcome]) -> Callable[[], tuple]:
        def job() -> tuple:
            started = time.time()
            status, rows, output = step()
            return status, rows, round(time.time() - started, 3), output

        return job

    def run_steps(**steps: Callable[[], Outcome]) -> dict[str, tuple]:
        return run_all({name: timed(step) for name, step in steps.items()})

    def land() -> Outcome:
        return "ok", land_events(raw, f"{out}/events", f"{out}/quarantine").count(), f"{out}/events"

    def flatten() -> Outcome:
        return "ok", land_pushes(pushes, f"{out}/tag_pushes").count(), f"{out}/tag_pushes"

    def check() -> Outcome:
        summary = run_suite(raw, f"{out}/quality").summary.first()
        return "passed" if summary["passed"] else "failed", summary["total_checks"], f"{out}/quality"

    def audit_plan() -> Outcome:
        audit = write_audit(audit_tracking_plan(raw, pushes, read_table(spark, data_dir, "tracking_plan")), f"{out}/tracking_plan")
        broken = audit.where("status = 'FAIL'").count()
        return "breached" if broken else "kept", broken, f"{out}/tracking_plan"

    def load_pulled() -> Outcome:
        rows = read_table(spark, data_dir, "api_report_rows")
        ends = {
            r["report_name"]: r["end"]
            for r in latest_runs(rows).groupBy("report_name").agg({"date_range_end": "max"}).withColumnRenamed("max(date_range_end)", "end").collect()
        }
        manifest = load_reports(decode_reports(rows), DATABASE, f"{out}/pulled", {n: ends.get(n) for n in REPORT_NAMES}, folder=f"{out}/reports")
        return "ok", manifest.where("table_name = 'total'").first()["row_count"], f"{DATABASE}.*"

    def build_reports() -> Outcome:
        events = read_landed(spark, f"{out}/events")
        start, end = rp.default_period(as_of)
        facts_path = f"{out}/session_facts"
        rp.session_facts(events, start, end).write.parquet(facts_path)
        built = rp.event_reports(events, start, end, as_of, spark.read.parquet(facts_path))
        manifest = load_reports(built, f"{DATABASE}_from_events", f"{out}/built", {n: as_of for n in REPORT_NAMES})
        return "ok", manifest.where("table_name = 'total'").first()["row_count"], f"{DATABASE}_from_events.*"

    def marts() -> Outcome:
        return "ok", publish_marts(spark, report_files(f"{out}/reports"), f"{out}/marts").count(), f"{out}/marts"

    def friction() -> Outcome:
        events = read_landed(spark, f"{out}/events")
        recs = friction_outputs(events, read_table(spark, data_dir, "friction_playbook"), f"{out}/funnel")
        return "ok", recs.count(), f"{out}/funnel"

    done = run_steps(land_events=land, flatten_tag_pushes=flatten, quality_suite=check, tracking_plan=audit_plan)
    gate_open = done["quality_suite"][0] == "passed"
    done["quality_gate"] = ("open" if gate_open else ("closed" if enforce_gate else "overridden"), None, 0.0, "")
    if gate_open or not enforce_gate:
        done |= run_steps(load_api_reports=load_pulled, build_report_tables=build_reports, funnel_friction=friction)
        done |= run_steps(publish_marts=marts)
    log = [(step, name, *done.get(name, ("skipped", None, 0.0, ""))) for step, name in enumerate(STEPS, start=1)]
    return spark.createDataFrame(log, LOG_SCHEMA)


def daily_refresh_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily flow with the quality verdict logged but not enforced."""
    return daily_refresh(spark, data_dir, enforce_gate=False)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if not args:
        print("usage: python -m shopfunnel.plans.daily <data_dir> [--no-gate]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("shopfunnel-daily").getOrCreate()
    log = daily_refresh(spark, args[0], enforce_gate="--no-gate" not in args)
    log.show(truncate=False)
    return 0 if log.where("status in ('closed', 'failed')").count() == 0 else 1


if __name__ == "__main__":
    raise SystemExit(main())
