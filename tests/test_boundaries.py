"""Results at their limits: exact alarm thresholds, empty inputs, repeated landings and malformed bodies."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import events
from pyspark.sql import functions as F

from shopfunnel.operators.marts import mart_daily_revenue
from shopfunnel.operators.quality import quality_report
from shopfunnel.operators.reports import approx_daily_users
from shopfunnel.sources.event_files import land_events
from shopfunnel.sources.tables import read_events, run_dir


@pytest.mark.parametrize(("before", "after", "change", "alarm"), [
    (1_000_000.00, 699_999.90, -30.0, True),
    (1_000_000.00, 700_000.00, -30.0, False),
    (2_000_000.00, 1_371_000.01, -31.4, True),
    (100.0, 150.0, 50.0, False),
])
def test_revenue_alarm_is_exact(spark, before, after, change, alarm):
    days = spark.createDataFrame([("20240301", before, 1, 1.0), ("20240302", after, 1, 1.0)], "date string, totalRevenue double, transactions long, averagePurchaseRevenue double")
    row = mart_daily_revenue(days).collect()[1]
    assert (row.change_pct, row.anomaly) == (change, alarm)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_estimates_are_within_five_percent(spark, data_root, folder):
    shop = read_events(spark, str(data_root / folder))
    found = approx_daily_users(shop, "2024-03-01", "2024-05-30")
    days = shop.withColumn("event_date", F.to_date(F.timestamp_millis("timestamp_ms")))
    exact = days.groupBy("event_date", "traffic_source").agg(F.countDistinct("user_pseudo_id").alias("users"), F.countDistinct("session_id").alias("sessions"))
    want = {(str(r.event_date), r.traffic_source): r for r in exact.collect()}
    rows = found.collect()
    assert rows
    for r in rows:
        own = want[(str(r.event_date), r.traffic_source)]
        assert abs(r.users_estimate - own.users) <= 0.05 * own.users and abs(r.sessions_estimate - own.sessions) <= 0.05 * own.sessions


def test_suite_of_no_events(spark):
    report = {r["check"] if "check" in r else r[0]: r.asDict() for r in quality_report(events(spark, [])).collect()}
    assert all(r["violations"] is not None for r in report.values())


def test_quarantine_survives_the_next_landing(spark):
    out = run_dir(spark, "landing")
    for day in (1, 2, 2):
        untimed = events(spark, [{"event_name": "purchase", "session_id": str(day), "received_at": dt.datetime(2024, 3, day, 12)}])
        assert land_events(untimed, f"{out}/events", f"{out}/quarantine").count() == 0
    assert sorted(r.session_id for r in spark.read.parquet(f"{out}/quarantine").select(F.col("session_id").cast("string")).collect()) == ["1", "2"]
