"""Restated revenue, channel credit, carts, crawlers and report requests on small frames with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import events, rows_of

from shopfunnel.operators import audiences, journeys, reports, requests, revenue_drops
from shopfunnel.plans.customers import funnels_without
from shopfunnel.sources.tables import read_events, run_dir

PERIOD = ("2024-03-01", "2024-05-30")
DAY = 86_400_000
MARCH = 1_709_251_200_000


def date(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def sale(day: int, received: float, revenue: float | None = 10.0, transaction: str | None = None, **more) -> dict:
    """A purchase at noon of a day of March, received ``received`` days into that month (1.0: its first midnight)."""
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=received - 1)
    noon = MARCH + (day - 1) * DAY + DAY // 2
    return {"event_name": "purchase", "timestamp_ms": noon, "received_at": at, "revenue": revenue if revenue is None else float(revenue), "transaction_id": transaction, **more}


SALES = [
    sale(1, 1.6, 10, "a"), sale(1, 2.5, 7),                     # a late sale adds to the first date
    sale(3, 3.6, 20, "moved"), sale(2, 5, 20, "moved"),         # an earlier copy arrives late and takes the sale away
    sale(4, 4.6, 30, "copied"), sale(4, 9, 31, "copied"),       # a later copy of the same time changes nothing
    sale(5, 6, None, "x"), sale(6, 6.9, 1, ""), sale(7, 7.9, 1, ""),
]
RESTATED = [
    (date(1), 10, 1, 17, 2, True), (date(2), None, None, 20, 1, True), (date(3), 20, 1, None, None, True),
    (date(4), 30, 1, 30, 1, False), (date(5), None, None, 0, 1, True), (date(6), 1, 1, 1, 1, False),
]


def test_falls_are_judged_on_exact_amounts(spark):
    shop = events(spark, [sale(1, 1, 100.0, traffic_source="Email"), sale(2, 2, 70.0), sale(4, 4, 48.99, session_id="s"), sale(4, 4, 0.0, traffic_source="Email")])
    assert rows_of(revenue_drops.revenue_drop_causes(shop, *PERIOD)) == [
        (date(4), date(2), "Email", None, 0, 0, 0, 0, 0, 1, 0, 0),
        (date(4), date(2), None, None, 0, 1, 0, 0, 1, 1, 70, 48.99),
    ]
    assert revenue_drops.revenue_drop_causes(shop.where("revenue > 60"), *PERIOD).count() == 0


def test_only_falling_dates_are_scanned_for_traffic(spark, odd):
    causes = revenue_drops.revenue_drop_causes(read_events(spark, odd), *PERIOD)
    plan = causes._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def facts(spark, rows):
    """Session facts from ``(user, session, channel, hours, revenue)``; a null revenue is no conversion."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [(u, s, c, start + dt.timedelta(hours=h), int(r is not None), float(r or 0)) for u, s, c, h, r in rows]
    return spark.createDataFrame(data, "user_pseudo_id string, session_id string, traffic_source string, first_ts timestamp, conversions bigint, revenue double")


def test_credit_of_each_channel(spark):
    sessions = facts(spark, [
        ("u", "1", "Ads", 0, None), ("u", "2", "Mail", 0, None), ("u", "3", "Ads", 0.5, 30), ("u", "4", None, 30, 40), ("u", "5", "Late", 31, None),
        (None, "6", "Mail", 1, 5), (None, "7", "Mail", 0, None), ("v", "8", "Never", 0, None), ("w", "9", "Ads", 9, 0),
    ])
    assert rows_of(journeys.channel_attribution(sessions)) == sorted([
        ("Ads", 70, 30, 10 + 10 + 10 + 10, 2), ("Mail", 5, 5, 10 + 10 + 5, 2), (None, 0, 40, 10, 0), ("Late", 0, 0, 0, 0), ("Never", 0, 0, 0, 0),
    ], key=repr)


def test_credits_add_up_to_revenue(spark, odd):
    own = reports.session_facts(read_events(spark, odd), *PERIOD)
    total = own.agg({"revenue": "sum"}).first()[0]
    credited = journeys.channel_attribution(own).agg({f"{c}_revenue": "sum" for c in ("first_touch", "last_touch", "linear")}).first()
    assert total > 0 and list(credited) == pytest.approx([total] * 3)


def test_carts_without_a_later_purchase(spark):
    cart = {"event_name": "add_to_cart", "user_pseudo_id": "u", "session_id": "s", "timestamp_ms": MARCH + 5000, "item_id": "b", "price": 1.005, "quantity": 1}
    other = {**cart, "user_pseudo_id": "v", "session_id": ""}
    shop = events(spark, [
        cart, cart, {**cart, "item_id": "a", "timestamp_ms": MARCH + 9000}, {**cart, "item_id": "", "price": float("nan")},
        {**cart, "event_name": "purchase", "timestamp_ms": MARCH + 4999}, {**cart, "event_name": "begin_checkout", "timestamp_ms": MARCH},
        other, {**other, "event_name": "purchase", "session_id": "later"}, {**cart, "user_pseudo_id": None}, {**cart, "timestamp_ms": None},
        {**cart, "user_pseudo_id": "w", "price": None, "item_id": None},
    ])
    first, last = (dt.datetime(2024, 3, 1, 0, 0, s) for s in (5, 9))
    assert rows_of(audiences.abandoned_carts(shop, *PERIOD)) == [
        ("u", "s", first, last, True, ("a", "b"), 2, 2.01), ("w", "s", first, first, False, (), 0, 0),
    ]


def browsing(user: str | None, views: int, shopping: int = 0) -> list[dict]:
    return [{"event_name": name, "user_pseudo_id": user, "session_id": "s", "device_category": "desktop"} for name in ["view_item"] * views + ["add_to_cart"] * shopping]


def test_crawlers_view_more_than_any_shopper(spark):
    rows = browsing("shopper", 3, 1) + browsing("equal", 3) + browsing("crawler", 4) + browsing("stray", 101, 1) + browsing(None, 500)
    shop = events(spark, rows)
    crawlers = audiences.crawler_users(shop)
    assert rows_of(crawlers) == [("crawler", 1, 4, 4, 3), ("stray", 1, 101, 102, 3)]
    assert audiences.crawler_users(events(spark, browsing("crawler", 9))).count() == 0
    folder = run_dir(spark, "crawlers")
    funnels_without(events(spark, [{**r, "session_id": r["user_pseudo_id"]} for r in rows]), crawlers, folder)
    views = [
        spark.read.option("header", True).csv(f"{folder}/{name}").where("stage = 'view_item'").first()["sessions"]
        for name in ("funnel_all", "funnel_without_crawlers")
    ]
    assert views == ["4", "2"]


def test_requests_equal_the_dedicated_reports(spark, odd):
    shop = read_events(spark, odd)
    own = reports.session_facts(shop, *PERIOD)
    answers = requests.answer_requests(shop, requests.SHOP_REQUESTS, *PERIOD)
    wanted = {
        "funnel_events": reports.report_funnel_events(shop, *PERIOD),
        "session_overview": reports.report_session_overview(own),
        "daily_revenue": reports.report_daily_revenue(shop, *PERIOD),
        "device_breakdown": reports.report_device_breakdown(own),
    }
    for request in requests.SHOP_REQUESTS:
        if request.name in wanted:
            dimensions = [requests.DIMENSIONS[d][0] for d in request.dimensions]
            report = wanted[request.name]
            report = report.toDF(*report.columns[: len(dimensions)], *request.metrics)
            long = report.unpivot(dimensions, [report[m].cast("double").alias(m) for m in request.metrics], "metric", "value")
            assert rows_of(answers.where(answers.report_name == request.name).select(*dimensions, "metric", "value")) == rows_of(long)


def test_totals_by_device(spark):
    view = {"event_name": "view_item", "session_id": "s", "user_pseudo_id": "u", "device_category": "mobile", "timestamp_ms": MARCH}
    shop = events(spark, [view, {**view, "session_id": "t", "timestamp_ms": MARCH + 9}, sale(1, 1, 5.5, session_id="t", device_category="mobile"), sale(1, 1, 2, session_id="t")])
    answers = requests.answer_requests(shop, requests.SHOP_REQUESTS[-1:], *PERIOD)
    assert {r.metric: r.value for r in answers.collect()} == {
        "eventCount": 4, "totalUsers": 1, "sessions": 2, "engagedSessions": 1, "bounceRate": 0.5, "averageSessionDuration": 21599.9955,
        "conversions": 2, "totalRevenue": 7.5, "transactions": 2, "averagePurchaseRevenue": 3.75,
    }


@pytest.mark.parametrize(("dimensions", "metrics"), [
    (("city",), ("sessions",)), (("date",), ("pageViews",)), (("eventName",), ("sessions",)), (("eventName",), ("bounceRate",)), (("date",), ("conversions",)),
])
def test_requests_that_cannot_be_answered_are_refused(spark, dimensions, metrics):
    with pytest.raises(ValueError, match="asked"):
        requests.answer_requests(events(spark, []), [requests.ReportRequest("asked", dimensions, metrics)], *PERIOD)
