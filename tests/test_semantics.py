"""Hand-computed answers for the exact semantics of funnels, friction, marts and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import events, report, stage_rows
from shopfunnel.operators import friction as fr
from shopfunnel.operators import funnel as fn
from shopfunnel.operators import marts as mt
from shopfunnel.operators import quality as qa
from shopfunnel.operators.events import dedup_purchases, order_totals


def _by_stage(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("stage_order").collect()]


def test_step_rates_fallbacks_and_drop_off(spark):
    # counts 10, 0, 4, 5, 0 across stages; distinct sessions per stage
    m = fn.funnel_metrics(events(spark, stage_rows([10, 0, 4, 5, 0])))
    assert _by_stage(m, "sessions", "step_rate_pct", "drop_off") == [
        (10, 100.0, 0),
        (0, 0.0, 10),
        (4, 100.0, 0),
        (5, 125.0, 0),
        (0, 0.0, 5),
    ]


def test_half_up_on_exact_values(spark):
    m = fn.funnel_metrics(events(spark, stage_rows([16, 1, 1, 1, 1])))
    rates = _by_stage(m, "step_rate_pct", "cumulative_rate_pct")
    assert rates[1] == (6.3, 6.3)


def test_segment_without_funnel_events_reports_zeros(spark):
    m = fn.funnel_metrics(events(spark, stage_rows([], device="tablet")))
    assert _by_stage(m, "sessions", "step_rate_pct", "cumulative_rate_pct") == [(0, 100.0, 0.0)] + [(0, 100.0, 0.0)] * 4


def test_repeating_events_changes_no_session_count(spark):
    e = events(spark, stage_rows([7, 5, 3, 2, 1]))
    once = fn.funnel_stage_sessions(e).collect()
    twice = fn.funnel_stage_sessions(e.unionByName(e).repartition(3)).collect()
    assert sorted(once) == sorted(twice)


def test_event_summary_example(spark):
    rows = []
    for stage, n in zip(["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"], [1000, 693, 183, 97, 42]):
        rows += [{"event_name": stage}] * n
    s = fn.funnel_event_summary(events(spark, rows))
    assert [r["step_rate_pct"] for r in s.orderBy("stage_order").collect()] == [100.0, 69.3, 26.4, 53.0, 43.3]


def _metrics(spark, rows):
    return spark.createDataFrame(
        rows, "device_category string, stage_order int, stage string, sessions bigint, step_rate_pct double"
    )


def test_friction_bands_use_rounded_ratio(spark):
    stages = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]
    desk = [100.0, 58.0, 60.0, 48.0, 50.0]
    mob = [100.0, 45.0, 40.0, 40.0, 0.0]
    rows = [("desktop", i + 1, s, 1000, desk[i]) for i, s in enumerate(stages)]
    rows += [("mobile", i + 1, s, 1000, mob[i]) for i, s in enumerate(stages)]
    g = {r["destination_stage"]: r for r in fr.friction_gaps(_metrics(spark, rows)).collect()}
    assert (g["view_item"]["ratio"], g["view_item"]["priority"]) == (1.29, "MEDIUM")
    assert g["add_to_cart"]["priority"] == "HIGH"
    assert (g["begin_checkout"]["ratio"], g["begin_checkout"]["priority"]) == (1.2, "MEDIUM")
    assert g["view_item"]["gap_pp"] == 13.0
    assert "purchase" not in g  # target rate 0 is omitted


def test_recoverable_sessions_and_ranking(spark):
    stages = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]
    rows = [
        ("desktop", 1, stages[0], 100, 100.0), ("desktop", 2, stages[1], 50, 50.0),
        ("desktop", 3, stages[2], 25, 50.0), ("desktop", 4, stages[3], 20, 80.0), ("desktop", 5, stages[4], 10, 50.0),
        ("mobile", 1, stages[0], 200, 100.0), ("mobile", 2, stages[1], 60, 30.0),
        ("mobile", 3, stages[2], 30, 50.0), ("mobile", 4, stages[3], 15, 50.0), ("mobile", 5, stages[4], 5, 33.3),
    ]
    r = fr.friction_revenue(_metrics(spark, rows)).orderBy("rank").collect()
    # view_item: floor(200 * 50 / 100) - 60 = 40; begin_checkout: floor(30 * 80 / 100) - 15 = 9
    assert [(x["destination_stage"], x["recoverable_sessions"], x["revenue_potential_usd"]) for x in r] == [
        ("view_item", 40, 1800.0),
        ("begin_checkout", 9, 405.0),
        ("purchase", 2, 90.0),
        ("add_to_cart", 0, 0.0),
    ]


def test_revenue_label():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(23895.0,), (1234.5,), (0.0,)], "v double")
    assert [r[0] for r in df.select(fr.revenue_label("v")).collect()] == ["$23,895", "$1,235", "$0"]


def test_daily_revenue_mart_example(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [{"date": d, "totalRevenue": v, "transactions": 1, "averagePurchaseRevenue": v, "extraction_date": dt.date(2024, 5, 30)} for d, v in zip(days, [100.0, 70.0, 48.0, 0.0, 50.0])]
    m = mt.mart_daily_revenue(report(spark, "daily_revenue", rows)).orderBy("event_date").collect()
    assert [r["change_pct"] for r in m] == [None, -30.0, -31.4, -100.0, None]
    assert [r["anomaly"] for r in m] == [False, False, True, True, False]
    assert [r["moving_avg_7"] for r in m] == [100.0, 85.0, 72.67, 54.5, 53.6]


def test_device_kpis_unweighted_conversion_and_no_desktop(spark):
    rows = [
        {"deviceCategory": "desktop", "operatingSystem": "Windows", "sessions": 100, "engagedSessions": 50, "conversions": 10, "totalRevenue": 100.0, "bounceRate": 0.5, "conversion_rate": 10.0},
        {"deviceCategory": "desktop", "operatingSystem": "Linux", "sessions": 100, "engagedSessions": 50, "conversions": 1, "totalRevenue": 10.0, "bounceRate": 0.5, "conversion_rate": 1.0},
    ]
    k = mt.mart_device_kpis(report(spark, "device_breakdown", rows)).collect()
    assert k[0]["conversion_rate_pct"] == 5.5
    mobile_only = [dict(r, deviceCategory="mobile") for r in rows]
    assert mt.mart_device_kpis(report(spark, "device_breakdown", mobile_only)).count() == 0


def test_event_order_rules(spark):
    rows = [
        # made-up sessions: a, start-view-cart-view goes backwards; b, unknown event first passes;
        # c, unknown event after a funnel step goes backwards; d, repeats and skips pass
        {"event_name": "session_start", "session_id": "a", "timestamp_ms": 1},
        {"event_name": "view_item", "session_id": "a", "timestamp_ms": 2},
        {"event_name": "add_to_cart", "session_id": "a", "timestamp_ms": 3},
        {"event_name": "view_item", "session_id": "a", "timestamp_ms": 4},
        {"event_name": "page_view", "session_id": "b", "timestamp_ms": 1},
        {"event_name": "session_start", "session_id": "b", "timestamp_ms": 2},
        {"event_name": "session_start", "session_id": "c", "timestamp_ms": 1},
        {"event_name": "page_view", "session_id": "c", "timestamp_ms": 2},
        {"event_name": "session_start", "session_id": "d", "timestamp_ms": 1},
        {"event_name": "session_start", "session_id": "d", "timestamp_ms": 1},
        {"event_name": "add_to_cart", "session_id": "d", "timestamp_ms": 5},
        {"event_name": "purchase", "session_id": "d", "timestamp_ms": None},
    ]
    assert qa.event_order(events(spark, rows)).first()["violations"] == 2


def test_revenue_identity_does_not_assume_tax_rate(spark):
    rows = [
        {"event_name": "purchase", "cart_value": 59.97, "shipping": 7.00, "tax": 5.40, "revenue": 72.37},
        {"event_name": "purchase", "cart_value": 10.0, "revenue": 10.0},
        {"event_name": "purchase", "cart_value": 10.0, "revenue": 10.01},
        {"event_name": "purchase", "cart_value": float("nan"), "revenue": 0.0},
    ]
    assert qa.revenue_identity(events(spark, rows)).first()["violations"] == 1


def test_repeated_transactions_count_ids_not_rows(spark):
    ids = ["A", "A", "A", "B", None, None]
    rows = [{"event_name": "purchase", "transaction_id": t} for t in ids]
    assert qa.unique_transactions(events(spark, rows)).first()["violations"] == 1


def test_scoped_check_is_left_out_without_scope_rows(spark):
    e = events(spark, [{"event_name": "session_start", "session_id": "s"}])
    assert qa.column_check(e, "qa_price").count() == 0
    report_checks = [r["check"] for r in qa.quality_report(e).collect()]
    assert "qa_price" not in report_checks and "qa_event_name" in report_checks


def test_dedup_is_idempotent_and_keeps_earliest(spark):
    rows = [
        {"event_name": "purchase", "transaction_id": "T", "timestamp_ms": 5, "revenue": 9.0},
        {"event_name": "purchase", "transaction_id": "T", "timestamp_ms": 3, "revenue": 7.0},
        {"event_name": "purchase", "transaction_id": "T", "timestamp_ms": None, "revenue": 1.0},
        {"event_name": "purchase", "transaction_id": None, "timestamp_ms": 1},
        {"event_name": "purchase", "transaction_id": None, "timestamp_ms": 1},
        {"event_name": "view_item", "transaction_id": "T"},
    ]
    once = dedup_purchases(events(spark, rows))
    kept = [r["timestamp_ms"] for r in once.where((F.col("event_name") == "purchase") & (F.col("transaction_id") == "T")).collect()]
    assert kept == [3]
    assert once.count() == 4
    assert sorted(dedup_purchases(once).collect(), key=repr) == sorted(once.collect(), key=repr)


def test_order_totals_exact_cents(spark):
    rows = [
        {"event_name": "add_to_cart", "session_id": "s", "price": 19.99, "quantity": 3, "timestamp_ms": 1},
        {"event_name": "add_to_cart", "session_id": "s", "price": 19.99, "quantity": 3, "timestamp_ms": 1},
        {"event_name": "add_to_cart", "session_id": "s", "price": 0.35, "quantity": 1, "timestamp_ms": 2},
        {"event_name": "add_to_cart", "session_id": "s", "price": float("nan"), "quantity": 1, "timestamp_ms": 3},
        {"event_name": "purchase", "session_id": "s", "shipping": 5.0, "timestamp_ms": 9},
    ]
    r = order_totals(events(spark, rows)).first()
    # 59.97 + 0.35 = 60.32; tax 4.8256 -> 4.83; 60.32 + 5 + 4.83
    assert (r["cart_value"], r["item_count"], r["tax"], r["shipping"], r["revenue"]) == (60.32, 4, 4.83, 5.0, 70.15)


def test_late_arrival_bands_and_negative_lag(spark):
    from shopfunnel.operators.arrivals import late_arrivals

    base = 1_711_000_000_000  # 2024-03-21 05:46:40 UTC

    def at(ms):
        return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)

    hour = 3_600_000
    rows = [
        {"event_name": "page_view", "timestamp_ms": base, "received_at": at(base - 1)},  # clock ahead
        {"event_name": "page_view", "timestamp_ms": base, "received_at": at(base + hour - 1)},
        {"event_name": "page_view", "timestamp_ms": base, "received_at": at(base + hour)},  # exactly one hour
        {"event_name": "page_view", "timestamp_ms": base, "received_at": at(base + 24 * hour + hour // 2)},
        {"event_name": "page_view", "timestamp_ms": base, "received_at": None},
        {"event_name": "page_view", "timestamp_ms": None, "received_at": at(base)},
        {"event_name": "page_view", "timestamp_ms": 0, "received_at": at(-2 * hour)},  # only lag is negative
    ]
    got = {r["utc_date"]: r.asDict() for r in late_arrivals(events(spark, rows)).collect()}
    day = got[dt.date(2024, 3, 21)]
    assert (day["events"], day["ahead"], day["within_hour"], day["within_day"], day["after_day"]) == (4, 1, 1, 1, 1)
    assert (day["late_pct"], day["max_lag_hours"]) == (50.0, 24.5)
    epoch = got[dt.date(1970, 1, 1)]
    assert (epoch["events"], epoch["ahead"], epoch["max_lag_hours"]) == (1, 1, -2.0)


def test_event_date_mismatch_directions(spark):
    from shopfunnel.operators.arrivals import event_date_mismatch

    late_evening = 1_711_065_600_000 - 1_000  # 2024-03-21 23:59:59 UTC
    rows = [
        {"device_category": "mobile", "timestamp_ms": late_evening, "event_date": "2024-03-21"},
        {"device_category": "mobile", "timestamp_ms": late_evening, "event_date": "2024-03-22"},
        {"device_category": "mobile", "timestamp_ms": late_evening, "event_date": "2024-03-20"},
        {"device_category": "mobile", "timestamp_ms": late_evening, "event_date": "21/03/2024"},
        {"device_category": "mobile", "timestamp_ms": late_evening, "event_date": None},
        {"device_category": None, "timestamp_ms": late_evening, "event_date": "2024-03-25"},
    ]
    got = {r["device_category"]: r for r in event_date_mismatch(events(spark, rows)).collect()}
    m = got["mobile"]
    assert (m["events"], m["mismatched"], m["day_ahead"], m["day_behind"], m["other"]) == (4, 3, 1, 1, 1)
    assert m["mismatch_pct"] == 75.0
    assert (got[None]["mismatched"], got[None]["other"]) == (1, 1)


def test_item_funnel_counts_sessions_not_rows(spark):
    from shopfunnel.operators.products import item_view_to_cart

    rows = [
        {"event_name": "view_item", "session_id": "s1", "item_id": "A"},
        {"event_name": "view_item", "session_id": "s1", "item_id": "A"},
        {"event_name": "add_to_cart", "session_id": "s1", "item_id": "A"},
        {"event_name": "view_item", "session_id": "s2", "item_id": "A"},
        {"event_name": "view_item", "session_id": "s3", "item_id": "A"},
        {"event_name": "add_to_cart", "session_id": "s4", "item_id": "B"},  # cart of an item never viewed
        {"event_name": "add_to_cart", "session_id": None, "item_id": "B"},
        {"event_name": "purchase", "session_id": "s1", "item_id": "A"},
    ]
    got = {r["item_id"]: r for r in item_view_to_cart(events(spark, rows)).collect()}
    a, b = got["A"], got["B"]
    assert (a["view_sessions"], a["cart_sessions"], a["viewed_and_carted"], a["carted_unviewed"]) == (3, 1, 1, 0)
    assert a["view_to_cart_pct"] == 33.33
    assert (b["view_sessions"], b["cart_sessions"], b["carted_unviewed"], b["view_to_cart_pct"]) == (0, 1, 1, None)


def test_channel_day_takes_the_first_timed_event(spark):
    from shopfunnel.operators.products import channel_daily_conversion

    day = 1_711_000_000_000  # 2024-03-21 UTC
    rows = [
        {"event_name": "session_start", "session_id": "a", "traffic_source": "Email", "timestamp_ms": day},
        {"event_name": "purchase", "session_id": "a", "traffic_source": "Direct", "timestamp_ms": day + 90_000_000},
        {"event_name": "session_start", "session_id": "b", "traffic_source": None, "timestamp_ms": day},
        {"event_name": "page_view", "session_id": "b", "traffic_source": "Email", "timestamp_ms": day},  # tie: null first
        {"event_name": "purchase", "session_id": "c", "traffic_source": "Referral", "timestamp_ms": None},
        {"event_name": "view_item", "session_id": "c", "traffic_source": "Email", "timestamp_ms": day + 1},
        {"event_name": "purchase", "session_id": None, "traffic_source": "Email", "timestamp_ms": day},
    ]
    got = {(r["traffic_source"], r["utc_date"]): r for r in channel_daily_conversion(events(spark, rows)).collect()}
    assert sorted(got, key=repr) == sorted([("Email", dt.date(2024, 3, 21)), (None, dt.date(2024, 3, 21))], key=repr)
    e = got[("Email", dt.date(2024, 3, 21))]
    # a bought a day later and still counts on its first day; c's purchase has no time and does not count
    assert (e["sessions"], e["purchasing_sessions"], e["conversion_pct"]) == (2, 1, 50.0)
    assert got[(None, dt.date(2024, 3, 21))]["purchasing_sessions"] == 0
