"""Large and sub-cent amounts, and named report metrics against the dedicated reports."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import events, rows_of

from shopfunnel.operators import reports as rp
from shopfunnel.operators.events import order_totals
from shopfunnel.operators.quality import required_parameters, required_params_check, revenue_identity
from shopfunnel.plans.daily import funnel_friction_job
from shopfunnel.operators.quality import QualityGateError
from shopfunnel.sources.tables import path_exists, read_events, shared_dir

PERIOD = ("2024-03-01", "2024-05-30")
NOON = 1_711_022_400_000


def test_large_amounts_are_summed_or_refused(spark):
    sales = [{"event_name": "purchase", "session_id": "s", "timestamp_ms": NOON, "revenue": r} for r in (5e12, 0.25)]
    assert rp.report_daily_revenue(events(spark, sales), *PERIOD).first().total_revenue == 5_000_000_000_000.25
    assert revenue_identity(events(spark, [*sales, {"event_name": "purchase", "revenue": 1e300}])).first().violations == 3
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        rp.report_daily_revenue(events(spark, [{**sales[0], "revenue": 1e25}]), *PERIOD).collect()


def test_tax_is_taken_on_the_rounded_cart(spark):
    line = {"event_name": "add_to_cart", "session_id": "s", "price": 0.3125, "quantity": 1}
    row = order_totals(events(spark, [{**line, "price": 0.5649}])).first()
    # 0.5649 rounds to 0.56, whose tax is 0.0448; untouched, it would be 0.045192 and round up
    assert (row.cart_value, row.tax, row.revenue) == (0.56, 0.04, 0.60)


def test_required_parameters_without_a_column_are_missing_everywhere(spark):
    plan = spark.createDataFrame(
        [("purchase", "revenue", 2, True), ("purchase", "coupon", 1, True), ("purchase", "coupon", 3, True), ("purchase", "tax", 4, False), ("view_item", "item_id", 1, True)],
        "event_name string, parameter string, position int, required boolean",
    )
    shop = events(spark, [{"event_name": "purchase"}, {"event_name": "purchase", "revenue": 1.0}, {"event_name": "view_item", "item_id": "i"}])
    assert rows_of(required_params_check(shop, required_parameters(plan))) == [
        ("purchase", "coupon", 2, 2), ("purchase", "revenue", 1, 0), ("view_item", "item_id", 0, 0)
    ]


def test_named_metrics_equal_the_dedicated_reports(spark, odd):
    shop = read_events(spark, odd)
    facts = rp.session_facts(shop, *PERIOD)
    channel_device = ["traffic_source", "device_category"]
    overview = ["sessions", "totalUsers", "bounceRate", "averageSessionDuration", "conversions", "totalRevenue"]
    assert rows_of(rp.run_report(shop, channel_device, overview, *PERIOD)) == rows_of(rp.report_session_overview(facts))
    revenue = rp.run_report(shop, ["utc_date"], ["totalRevenue", "transactions", "averagePurchaseRevenue"], *PERIOD)
    assert rows_of(revenue) == rows_of(rp.report_daily_revenue(shop, *PERIOD))
    devices = rp.run_report(shop, ["device_category", "operating_system"], ["sessions", "engagedSessions", "conversions", "totalRevenue", "bounceRate"], *PERIOD)
    assert rows_of(devices) == rows_of(rp.report_device_breakdown(facts).drop("conversion_rate"))


def test_purchases_beside_events_count_once(spark):
    copy = {"event_name": "purchase", "session_id": "s", "user_pseudo_id": "u", "transaction_id": "T", "timestamp_ms": NOON, "revenue": 7.5}
    shop = events(spark, [copy, {**copy, "timestamp_ms": NOON + 1}, {**copy, "event_name": "view_item"}])
    row = rp.run_report(shop, ["device_category"], ["eventCount", "totalUsers", "transactions", "totalRevenue"], *PERIOD).first()
    assert tuple(row) == (None, 3, 1, 1, 7.5)


@pytest.mark.parametrize(("dimensions", "metrics"), [
    (["event_name"], ["sessions"]), (["utc_date"], ["bounceRate"]), ([], ["pageViews"]), ([], ["bounceRate", "eventCount"]),
])
def test_reports_that_cannot_be_right_are_refused(spark, dimensions, metrics):
    with pytest.raises(ValueError):
        rp.run_report(events(spark, []), dimensions, metrics, *PERIOD)


def test_closed_gate_writes_nothing(spark, odd):
    before = path_exists(spark, f"{shared_dir(spark)}/funnel_friction_job")
    with pytest.raises(QualityGateError):
        funnel_friction_job(spark, odd)
    assert path_exists(spark, f"{shared_dir(spark)}/funnel_friction_job") == before
