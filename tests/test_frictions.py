"""Frictions, their advice, report comparisons and small summaries against hand-computed answers."""

from __future__ import annotations

import datetime as dt
import json

from helpers import events, report, rows_of, stage_rows

from shopfunnel.operators import friction, funnel, marts, quality, reports
from shopfunnel.plans import streams
from shopfunnel.plans.quality import run_suite
from shopfunnel.plans.reports import load_reports
from shopfunnel.schema import API_REPORT_ROW_SCHEMA, FRICTION_PLAYBOOK_SCHEMA
from shopfunnel.sources.api_reports import cast_metrics
from shopfunnel.sources.tables import run_dir

NOON = 1_711_022_400_000


def metrics(spark):
    """Step rates of 80, 50, 50 and 50 % on desktop, and of 60, 25, 50 and 20 % on mobile."""
    return funnel.funnel_metrics(events(spark, stage_rows([100, 80, 40, 20, 10]) + stage_rows([200, 120, 30, 15, 3], "mobile")))


def playbook(spark):
    return spark.createDataFrame([("purchase", "costs appear late", ["show them"]), ("*", "unknown", ["ask", "test"])], FRICTION_PLAYBOOK_SCHEMA)


def test_recommendations(spark):
    # of 200 mobile sessions 160 would view a product at desktop's rate, 40 more than did, at $45 each
    assert [tuple(r) for r in friction.friction_recommendations(metrics(spark), playbook(spark)).orderBy("rank").collect()] == [
        (1, "session_start -> view_item", "view_item", "MEDIUM", 40, 1800.0, "$1,800", "unknown", ["ask", "test"]),
        (2, "view_item -> add_to_cart", "add_to_cart", "HIGH", 30, 1350.0, "$1,350", "unknown", ["ask", "test"]),
        (3, "begin_checkout -> purchase", "purchase", "HIGH", 4, 180.0, "$180", "costs appear late", ["show them"]),
        (4, "add_to_cart -> begin_checkout", "begin_checkout", "LOW", 0, 0.0, "$0", "unknown", ["ask", "test"]),
    ]


def test_insights(spark):
    row = friction.friction_insights(metrics(spark), playbook(spark)).first()
    assert (row.top_stage, row.abandonment_pct, row.conversion, row.overall_ratio) == ("view_item", 40.0, {"desktop": "10.0%", "mobile": "1.5%"}, 6.7)
    assert row.headline == "40.0% of mobile sessions drop at session_start -> view_item; desktop converts 6.7x better than mobile overall"
    assert [r.destination_stage for r in row.frictions] == [r.destination_stage for r in row.recommendations] == ["view_item", "add_to_cart", "purchase", "begin_checkout"]


def test_report_funnel_beside_the_event_funnel(spark):
    users = {"session_start": (30, 20), "view_item": (10, 15), "purchase": (2, 3)}
    rows = [{"eventName": e, "deviceCategory": "mobile", "sessionDefaultChannelGroup": c, "totalUsers": n} for e, own in users.items() for c, n in zip("ab", own)]
    found = funnel.funnel_from_report(report(spark, "funnel_events", rows))
    # nothing can be lost after a stage that nobody reached, so the next step counts as 100 %
    assert [tuple(r) for r in found.orderBy("stage_order").select("sessions", "step_rate_pct", "cumulative_rate_pct").collect()] == [
        (50, 100.0, 100.0), (25, 50.0, 50.0), (0, 0.0, 0.0), (0, 100.0, 0.0), (5, 100.0, 10.0)
    ]
    compared = funnel.funnel_compare(metrics(spark), found).where("stage = 'view_item'")
    assert rows_of(compared) == [("desktop", "view_item", 2, 80, None, None), ("mobile", "view_item", 2, 120, 25, -95)]


def test_metric_texts(spark):
    texts = ["12", "0.25", "", "(not set)", None, "1e3", "NaN", " 7"]
    row = ("r", "p", "2024-05-30", None, None, ["d"], ["x"], [f"m{i}" for i in range(len(texts))], texts)
    found = cast_metrics(spark.createDataFrame([row], API_REPORT_ROW_SCHEMA)).orderBy("metric").collect()
    assert [r.value for r in found[:5]] == [12.0, 0.25, None, None, None] and found[6].value is None
    assert all(r.extraction_date == dt.date(2024, 5, 30) and r.parsed == (r.value is not None) for r in found)


def test_days_without_revenue(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 1), 5.0), (dt.date(2024, 3, 3), 0.0)], "event_date date, total_revenue double")
    found = quality.zero_revenue_days(days, "2024-03-01", "2024-03-04")
    assert [r[0] for r in found.orderBy("event_date").collect()] == [dt.date(2024, 3, d) for d in (2, 3, 4)]


def test_ratio_bands(spark):
    ratios = spark.createDataFrame([(2.0,), (1.9,), (1.5,), (1.4,), (None,)], "ratio_desktop_mobile double")
    assert [r.status for r in marts.ratio_status(ratios).collect()] == ["red", "orange", "orange", "green", None]


def test_lineage_stamps(spark):
    sales = spark.createDataFrame([(dt.date(2024, 3, 1), 5.0)], "event_date date, total_revenue double")
    row = reports.stamp_lineage(sales, "2024-05-30", "2024-03-01", "2024-05-30").first().asDict()
    end = dt.date(2024, 5, 30)
    assert row == {"date": dt.date(2024, 3, 1), "totalRevenue": 5.0, "extraction_date": end, "date_range_start": dt.date(2024, 3, 1), "date_range_end": end}


def test_written_quality_summary(spark):
    run = run_suite(events(spark, stage_rows([2, 1, 1, 1, 1])), run_dir(spark, "suite"))
    summary = run.summary.first().asDict()
    text = "".join(r.value for r in spark.read.text(f"{run.folder}/summary").collect())
    written = json.loads(text)
    failed = run.report.where("status = 'FAIL'")
    assert summary["passed"] is False and written["passed"] is False
    assert summary["total_checks"] == written["total_checks"] == run.report.count()
    assert {"qa_user_id", "qa_transaction_id"} <= {r.check for r in failed.where("critical").collect()}


def test_loaded_reports_hold_the_rows_and_their_backup(spark):
    row = {"date": dt.date(2024, 3, 1), "totalRevenue": 5.5, "transactions": 2, "averagePurchaseRevenue": 2.75, "extraction_date": dt.date(2024, 5, 30)}
    names = ("funnel_events", "session_overview", "daily_revenue", "device_breakdown")
    tables = {n: report(spark, n, [row] if n == "daily_revenue" else []) for n in names}
    folder = run_dir(spark, "loads")
    manifest = load_reports(tables, "loads_test", folder, dict.fromkeys(names, "2024-05-30"))
    assert {r.table_name: r.row_count for r in manifest.collect()} == dict.fromkeys(names, 0) | {"daily_revenue": 1, "total": 1}
    assert rows_of(spark.table("loads_test.daily_revenue")) == rows_of(tables["daily_revenue"])
    backup = spark.read.option("header", True).csv(f"{folder}/daily_revenue_2024-05-30").first().asDict()
    assert backup == {"date": "2024-03-01", "totalRevenue": "5.5", "transactions": "2", "averagePurchaseRevenue": "2.75", "extraction_date": "2024-05-30"}


def test_running_revenue(spark):
    folder = run_dir(spark, "stream_source")
    sale = {"event_name": "purchase", "transaction_id": "a", "timestamp_ms": NOON, "revenue": 1.005, "received_at": dt.datetime(2024, 3, 21, 12)}
    later = {**sale, "transaction_id": None, "timestamp_ms": NOON + 86_400_000}
    events(spark, [sale, sale, {**sale, "transaction_id": "b"}, later, later, {**sale, "event_name": "view_item"}]).write.parquet(f"{folder}/shop_events.parquet")
    assert rows_of(streams.stream_daily_revenue(spark, folder)) == [(dt.date(2024, 3, 21), 2.01, 2), (dt.date(2024, 3, 22), 2.01, 2)]


def test_channels_are_ranked_by_recoverable_revenue(spark):
    channels = metrics(spark).withColumnRenamed("device_category", "traffic_source").replace({"desktop": "Organic Search", "mobile": "Email"}, subset=["traffic_source"])
    found = friction.segment_friction_ranking(channels).orderBy("rank").collect()
    assert [(r.traffic_source, r.destination_stage, r.revenue_potential_usd) for r in found][:3] == [
        ("Email", "view_item", 1800.0), ("Email", "add_to_cart", 1350.0), ("Email", "purchase", 180.0)
    ]
