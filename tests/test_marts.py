"""Hand-computed answers of the dashboard marts, and marts read by another session."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import report, rows_of

from shopfunnel.operators import marts as mt
from shopfunnel.plans.reports import (
    MART_NAMES, load_reports, mart_executive_summary, open_marts, publish_dashboard_marts, publish_lasting_marts, publish_marts, report_files,
)
from shopfunnel.sources.api_reports import decode_reports
from shopfunnel.sources.tables import read_table, run_dir

RUN = dt.date(2024, 5, 30)


def _tables(spark):
    def funnel(event, channel, device, users, count):
        return {"eventName": event, "sessionDefaultChannelGroup": channel, "deviceCategory": device, "totalUsers": users, "eventCount": count, "extraction_date": RUN}

    def overview(channel, device, sessions, users, bounce, seconds, conversions, revenue):
        return {"sessionDefaultChannelGroup": channel, "deviceCategory": device, "sessions": sessions, "totalUsers": users, "bounceRate": bounce, "averageSessionDuration": seconds, "conversions": conversions, "totalRevenue": revenue, "extraction_date": RUN}

    def device(name, system, sessions, engaged, conversions, revenue, rate):
        return {"deviceCategory": name, "operatingSystem": system, "sessions": sessions, "engagedSessions": engaged, "conversions": conversions, "totalRevenue": revenue, "bounceRate": 0.5, "conversion_rate": rate, "extraction_date": RUN}

    return {
        "funnel_events": report(spark, "funnel_events", [
            funnel("session_start", "Direct", "mobile", 60, 80), funnel("session_start", "Email", "mobile", 20, 20),
            funnel("purchase", "Direct", "mobile", 5, 6), funnel("purchase", "Email", "mobile", 4, 4), funnel("purchase", "Email", "tablet", 1, 1),
        ]),
        "session_overview": report(spark, "session_overview", [
            overview("Direct", "mobile", 80, 60, 0.25, 30.4, 6, 300.0), overview("Direct", "desktop", 40, 30, 0.5, 90.5, 4, 600.0),
            overview("Email", "mobile", 0, 0, None, None, 0, 100.0),
        ]),
        "daily_revenue": report(spark, "daily_revenue", [
            {"date": dt.date(2024, 5, 1), "totalRevenue": 600.0, "transactions": 6, "averagePurchaseRevenue": 100.0, "extraction_date": RUN},
            {"date": dt.date(2024, 5, 3), "totalRevenue": 400.5, "transactions": 3, "averagePurchaseRevenue": 133.5, "extraction_date": RUN},
        ]),
        "device_breakdown": report(spark, "device_breakdown", [
            device("desktop", "Windows", 40, 30, 4, 600.0, 10.0), device("mobile", "Android", 60, 20, 3, 300.0, 5.0), device("mobile", "iOS", 20, 5, 1, 100.0, 3.0),
        ]),
    }


def test_funnel_marts(spark):
    funnel = _tables(spark)["funnel_events"]
    rates = mt.mart_funnel_conversion(funnel).select("stage", "traffic_source", "device_category", "start_users", "cumulative_rate_pct")
    assert rows_of(rates) == [
        ("purchase", "Direct", "mobile", 80, 6.25), ("purchase", "Email", "mobile", 80, 5.0), ("purchase", "Email", "tablet", None, None),
        ("session_start", "Direct", "mobile", 80, 75.0), ("session_start", "Email", "mobile", 80, 25.0),
    ]
    assert rows_of(mt.funnel_by_device(funnel)) == [
        (1, "session_start", "mobile", 80, 80, 100.0), (5, "purchase", "mobile", 9, 80, 11.25), (5, "purchase", "tablet", 1, None, None)
    ]


def test_channel_marts(spark):
    overview = _tables(spark)["session_overview"]
    assert rows_of(mt.mart_channel_performance(overview).drop("extraction_date")) == [
        ("Direct", "desktop", 40, 30, 50.0, 91.0, 4, 600.0, 10.0, 15.0, 60.0),
        ("Direct", "mobile", 80, 60, 25.0, 30.0, 6, 300.0, 7.5, 3.75, 30.0),
        ("Email", "mobile", 0, 0, None, None, 0, 100.0, None, None, 10.0),
    ]
    assert rows_of(mt.channel_rollup(overview)) == [("Direct", 900.0, 90, 90.0, 10.0), ("Email", 100.0, 0, 10.0, None)]


def test_marts_outlive_their_session_and_follow_later_loads(spark):
    folder, database = run_dir(spark, "marts"), "lasting_test"
    tables = _tables(spark)
    ends = dict.fromkeys(tables, RUN)
    load_reports(tables, database, f"{folder}/backup", ends, folder=f"{folder}/reports")
    counts = {r.view_name: r.row_count for r in publish_marts(spark, report_files(f"{folder}/reports"), f"{folder}/marts").collect()}
    assert counts == dict(zip(MART_NAMES, (5, 3, 2, 2, 1), strict=True))
    other = spark.newSession()
    open_marts(other, f"{folder}/marts")
    summary = other.table("mart_executive_summary").first()
    # conversion 9 of 120; orders of 1000.50 / 9; mobile converts at the mean of 5 and 3
    assert tuple(summary)[:9] == (1000.5, 9, 120, 90, 7.5, 111.17, 10.0, 4.0, 2.5)
    assert (summary.period_start, summary.period_end, summary.last_extraction) == (dt.date(2024, 5, 1), dt.date(2024, 5, 3), RUN)
    # a program that knows no tables yet loads one date less into the same folder
    spark.sql(f"DROP DATABASE {database} CASCADE")
    load_reports(tables | {"daily_revenue": tables["daily_revenue"].where("transactions = 3")}, database, f"{folder}/backup", ends, folder=f"{folder}/reports")
    assert other.table("mart_executive_summary").first().revenue_total == 400.5
    assert other.table("mart_daily_revenue").count() == spark.table("mart_daily_revenue").count() == 1


@pytest.mark.parametrize("source", ["odd", "sf001", None])
def test_view_statements_give_the_marts(spark, request, source):
    tables = decode_reports(read_table(spark, request.getfixturevalue(source), "api_report_rows")) if source else _tables(spark)
    falls = [{"date": dt.date(2024, 6, d), "totalRevenue": r, "transactions": 1} for d, r in enumerate([0.0, -10.0, -14.0, 100.005, 70.0, 49.0, 48.99, None], 1)]
    tables = {**tables, "daily_revenue": tables["daily_revenue"].unionByName(report(spark, "daily_revenue", falls).select(tables["daily_revenue"].columns))}
    for name, table in tables.items():
        table.createOrReplaceTempView(f"own_{name}")
    publish_marts(spark, {name: f"own_{name}" for name in tables})
    kpis = mt.mart_device_kpis(tables["device_breakdown"])
    for name, mart in {
        "mart_funnel_conversion": mt.mart_funnel_conversion(tables["funnel_events"]),
        "mart_channel_performance": mt.mart_channel_performance(tables["session_overview"]),
        "mart_daily_revenue": mt.mart_daily_revenue(tables["daily_revenue"]),
        "mart_device_kpis": kpis,
        "mart_executive_summary": mt.mart_executive_summary(tables["daily_revenue"], tables["session_overview"], kpis),
    }.items():
        assert spark.table(name).dtypes == mart.dtypes, name
        assert rows_of(spark.table(name)) == rows_of(mart), name


def test_lasting_figures(spark, odd):
    figures = publish_lasting_marts(spark, odd)
    assert rows_of(figures) == rows_of(publish_lasting_marts(spark, odd))
    summary = {r.metric: r.value for r in figures.where("mart = 'mart_executive_summary'").collect()}
    own = mart_executive_summary(spark, odd).first().asDict()
    assert len(summary) == 9 and all(value == own[metric] for metric, value in summary.items())
    assert {r.metric for r in figures.where("stage IS NOT NULL").collect()} == {"users", "events", "start_users", "cumulative_rate_pct"}
