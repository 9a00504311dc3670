"""What lies behind each alarming fall in daily revenue: traffic, checkouts and purchases by channel and device."""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, money, round_dec
from shopfunnel.operators.events import date_range_filter, deduplicated_purchases, utc_date
from shopfunnel.operators.reports import KEPT_PURCHASES_SQL
from shopfunnel.sources.tables import materialize

ALARMING_FALL = "0.3"
GROUP = ("traffic_source", "device_category")
FIGURES = ("sessions", "checkouts", "transactions", "revenue")


def revenue_drops(sales: DataFrame, fall: str = ALARMING_FALL) -> DataFrame:
    """``(event_date, previous_date)`` where revenue fell by more than ``fall`` from the previous date with sales."""
    days = sales.groupBy("event_date").agg(F.round(F.sum("revenue"), 2).alias("revenue"))
    # one row per date
    dates = Window.orderBy("event_date")
    before = F.lag("revenue").over(dates)
    lost = before - F.col("revenue") > F.abs(before) * F.lit(fall).cast("decimal(4,3)")
    return days.select("event_date", F.lag("event_date").over(dates).alias("previous_date"), lost.alias("lost")).where("lost").drop("lost")


def _on_dates(dates: set[dt.date]) -> Column:
    """Rows on one of ``dates``, as one time range per run of successive dates."""
    day = dt.timedelta(days=1)
    starts = sorted(d for d in dates if d - day not in dates)
    ends = sorted(d for d in dates if d + day not in dates)
    return functools.reduce(operator.or_, map(date_range_filter, starts, ends))


def revenue_drop_causes(events: DataFrame, start, end, fall: str = ALARMING_FALL) -> DataFrame:
    """Per falling date, channel and device: sessions, checkouts, transactions and revenue, with those of the date before.

    Only the purchases of the period are read to find the falls; of all other events only those of the
    falling dates and their predecessors.
    """
    nothing = F.lit(0).cast(MONEY)
    sales = deduplicated_purchases(events.where(date_range_filter(start, end)))
    sales = materialize(sales.select(utc_date().alias("event_date"), *GROUP, F.coalesce(money("revenue"), nothing).alias("revenue")), "drop_sales")
    drops = materialize(revenue_drops(sales, fall), "revenue_drops", small=True)
    dates = {d for row in drops.collect() for d in row}
    seen = events.where(_on_dates(dates) if dates else F.lit(False))
    visits = (
        seen.groupBy(utc_date().alias("event_date"), *GROUP, "session_id")
        .agg(F.max(F.when(F.col("event_name") == "begin_checkout", F.col("session_id"))).alias("checkout"))
        .groupBy("event_date", *GROUP)
        .agg(F.count("session_id").alias("sessions"), F.count("checkout").alias("checkouts"))
        .select("event_date", *GROUP, "sessions", "checkouts", F.lit(0).cast("long").alias("transactions"), nothing.alias("revenue"))
    )
    zero = F.lit(0).cast("long")
    paid = sales.groupBy("event_date", *GROUP).agg(F.count("*").alias("transactions"), F.sum("revenue").alias("revenue"))
    paid = paid.select("event_date", *GROUP, zero.alias("sessions"), zero.alias("checkouts"), "transactions", "revenue")
    both = F.inline(F.array(
        F.struct(F.col("event_date").alias("day"), F.lit(False).alias("is_before")),
        F.struct(F.col("previous_date").alias("day"), F.lit(True).alias("is_before")),
    ))
    compared = drops.select("event_date", "previous_date", both)
    figures = visits.union(paid).withColumnRenamed("event_date", "day").join(compared, "day")
    sums = figures.groupBy("event_date", "previous_date", *GROUP).agg(
        *[
            F.sum(F.when(F.col("is_before") == before, F.col(c)).otherwise(nothing if c == "revenue" else zero)).alias(c + suffix)
            for c in FIGURES
            for before, suffix in ((True, "_before"), (False, ""))
        ]
    )
    return sums.select(*[round_dec(c, 2).alias(c) if c.startswith("revenue") else F.col(c) for c in sums.columns])


# DuckDB statement over a view ``shop_events``, used by the tests as a reference.
REVENUE_DROP_CAUSES_SQL = f"""
WITH k AS (
  SELECT make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS d, traffic_source AS c, device_category AS v,
    CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END::DECIMAL(18,6) AS amount
  FROM ({KEPT_PURCHASES_SQL})),
days AS (SELECT d, round(sum(amount), 2) AS revenue FROM k GROUP BY 1),
falls AS (
  SELECT event_date, previous_date FROM (
    SELECT d AS event_date, lag(d) OVER (ORDER BY d) AS previous_date, revenue, lag(revenue) OVER (ORDER BY d) AS before FROM days)
  WHERE 10 * revenue < 7 * before),
e AS (
  SELECT make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS d, traffic_source AS c, device_category AS v,
    count(DISTINCT session_id) AS sessions, count(DISTINCT session_id) FILTER (WHERE event_name = 'begin_checkout') AS checkouts
  FROM shop_events WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT d, c, v, count(*) AS transactions, round(sum(amount), 2)::DOUBLE AS revenue FROM k GROUP BY 1, 2, 3),
both_days AS (
  SELECT DISTINCT f.event_date, f.previous_date, e.c, e.v FROM falls f JOIN e ON e.d = f.event_date OR e.d = f.previous_date)
SELECT b.event_date, b.previous_date, b.c AS traffic_source, b.v AS device_category,
  coalesce(e0.sessions, 0)::BIGINT AS sessions_before, coalesce(e1.sessions, 0)::BIGINT AS sessions,
  coalesce(e0.checkouts, 0)::BIGINT AS checkouts_before, coalesce(e1.checkouts, 0)::BIGINT AS checkouts,
  coalesce(g0.transactions, 0)::BIGINT AS transactions_before, coalesce(g1.transactions, 0)::BIGINT AS transactions,
  coalesce(g0.revenue, 0) AS revenue_before, coalesce(g1.revenue, 0) AS revenue
FROM both_days b
LEFT JOIN e e0 ON e0.d = b.previous_date AND e0.c IS NOT DISTINCT FROM b.c AND e0.v IS NOT DISTINCT FROM b.v
LEFT JOIN e e1 ON e1.d = b.event_date AND e1.c IS NOT DISTINCT FROM b.c AND e1.v IS NOT DISTINCT FROM b.v
LEFT JOIN g g0 ON g0.d = b.previous_date AND g0.c IS NOT DISTINCT FROM b.c AND g0.v IS NOT DISTINCT FROM b.v
LEFT JOIN g g1 ON g1.d = b.event_date AND g1.c IS NOT DISTINCT FROM b.c AND g1.v IS NOT DISTINCT FROM b.v
"""
