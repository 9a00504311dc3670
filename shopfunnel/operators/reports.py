"""Report aggregations computed from events, in place of a hosted analytics service.

Formulas (our definitions of the service's metrics):

* ``eventCount`` rows; ``totalUsers`` exact distinct non-null ``user_pseudo_id``.
* ``sessions`` distinct non-null ``session_id``; a session takes the device,
  channel and OS of its earliest row (ties to the smallest values, nulls last).
* ``conversions`` purchases after deduplication by transaction id;
  ``totalRevenue`` their revenue (null as 0), summed as exact decimals.
* ``engagedSessions`` sessions longer than 10 s or with a conversion;
  ``bounceRate = 1 - engaged / sessions``.

Session metrics come from :func:`session_facts`, one aggregation keyed by
``session_id`` over the period's events and the first copies of its purchases
unioned in (two scans, no join).  Distinct users never add up across groups, so every
report is computed from events or session facts, never from another report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, int_ratio, money, round_dec
from shopfunnel.operators.events import date_range_filter, deduplicated_purchases, first_purchases, period_bounds, utc_date
from shopfunnel.schema import STAGE_NAMES

DEFAULT_AS_OF = "2024-05-30"
ENGAGED_SECONDS = 10


def default_period(as_of: str = DEFAULT_AS_OF, days_back: int = 90) -> tuple[dt.date, dt.date]:
    return period_bounds(as_of, days_back)


def _in_period(events: DataFrame, start, end) -> DataFrame:
    return events.where(date_range_filter(start, end))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]


def session_facts(events: DataFrame, start, end) -> DataFrame:
    """One row per non-null session of the period with its dimensions, duration, conversions and revenue."""
    ev = _in_period(events, start, end)
    first_key = F.struct(
        F.col("timestamp_ms").alias("ts"),
        *_nulls_last("device_category"),
        *_nulls_last("traffic_source"),
        *_nulls_last("operating_system"),
        *_nulls_last("user_pseudo_id"),
    )
    nothing = F.lit(0).cast(MONEY)
    # purchases without an id are never copies, so they count where they are
    counts_here = F.coalesce((F.col("event_name") == "purchase") & F.col("transaction_id").isNull(), F.lit(False))
    rows = ev.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.col("timestamp_ms").alias("ts"),
        first_key.alias("first"),
        F.lit(1).alias("ev"),
        counts_here.cast("int").alias("conv"),
        F.when(counts_here, F.coalesce(money("revenue"), nothing)).otherwise(nothing).alias("rev"),
    )
    firsts = first_purchases(ev.where(F.col("event_name") == "purchase").select("transaction_id", "session_id", "timestamp_ms", "received_at", "revenue"))
    conv = firsts.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.lit(None).cast("long").alias("ts"),
        F.lit(None).cast(rows.schema["first"].dataType).alias("first"),
        F.lit(0).alias("ev"),
        F.lit(1).alias("conv"),
        F.coalesce(money("revenue"), nothing).alias("rev"),
    )
    agg = rows.unionByName(conv).groupBy("session_id").agg(
        F.min("first").alias("first"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        F.sum("ev").cast("long").alias("events"),
        F.sum("conv").cast("long").alias("conversions"),
        F.sum("rev").alias("rev"),
    )
    duration = (F.col("t1") - F.col("t0")) / 1000.0
    return agg.select(
        "session_id",
        F.col("first.user_pseudo_id").alias("user_pseudo_id"),
        F.col("first.device_category").alias("device_category"),
        F.col("first.traffic_source").alias("traffic_source"),
        F.col("first.operating_system").alias("operating_system"),
        F.timestamp_millis("t0").alias("first_ts"),
        duration.alias("duration_s"),
        "events",
        "conversions",
        round_dec("rev", 2).alias("revenue"),
        ((duration > ENGAGED_SECONDS) | (F.col("conversions") > 0)).alias("engaged"),
    )


def report_funnel_events(events: DataFrame, start, end) -> DataFrame:
    """Events and distinct users per funnel event, channel and device over the period."""
    ev = _in_period(events, start, end).where(F.col("event_name").isin(list(STAGE_NAMES)))
    return ev.groupBy("event_name", "traffic_source", "device_category").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_pseudo_id").alias("total_users"),
    )


def _bounce(sessions: Column, engaged: Column) -> Column:
    return F.when(sessions == 0, F.lit(None).cast("double")).otherwise(1 - engaged / sessions)


def report_session_overview(facts: DataFrame) -> DataFrame:
    """Sessions, users, bounce, duration, conversions and revenue per channel and device."""
    g = facts.groupBy("traffic_source", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("total_users"),
        F.count_if("engaged").alias("engaged"),
        F.avg("duration_s").alias("avg_session_duration"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum(money("revenue")).alias("rev"),
    )
    return g.select(
        "traffic_source",
        "device_category",
        "sessions",
        "total_users",
        _bounce(F.col("sessions"), F.col("engaged")).alias("bounce_rate"),
        "avg_session_duration",
        "conversions",
        round_dec("rev", 2).alias("total_revenue"),
    )


def report_daily_revenue(events: DataFrame, start, end) -> DataFrame:
    """Revenue, transactions and mean order value per UTC day with purchases, ascending."""
    kept = deduplicated_purchases(_in_period(events, start, end))
    g = kept.groupBy(utc_date().alias("event_date")).agg(
        F.sum(F.coalesce(money("revenue"), F.lit(0).cast(MONEY))).alias("rev"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return g.select(
        "event_date",
        round_dec("rev", 2).alias("total_revenue"),
        "transactions",
        round_dec(F.try_divide(F.col("rev").cast(MONEY), F.col("transactions").cast("decimal(20,0)")), 2).alias(
            "avg_purchase_revenue"
        ),
    ).orderBy("event_date")


def report_device_breakdown(facts: DataFrame) -> DataFrame:
    """Sessions, engagement, conversions, revenue and rates per device and operating system."""
    g = facts.groupBy("device_category", "operating_system").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum(money("revenue")).alias("rev"),
    )
    return g.select(
        "device_category",
        "operating_system",
        "sessions",
        "engaged_sessions",
        "conversions",
        round_dec("rev", 2).alias("total_revenue"),
        _bounce(F.col("sessions"), F.col("engaged_sessions")).alias("bounce_rate"),
        int_ratio("conversions", "sessions", 2).alias("conversion_rate"),
    )


# Metrics that run_report knows by name, each with its output column and how it is aggregated:
# over events, over purchases counted once per transaction, or over session facts.
EVENT_METRICS: dict[str, tuple[str, Callable[[], Column]]] = {
    "eventCount": ("event_count", lambda: F.count_if(~F.col("sale"))),
    "totalUsers": ("total_users", lambda: F.count_distinct(F.when(~F.col("sale"), F.col("user_pseudo_id")))),
    "sessions": ("sessions", lambda: F.count_distinct(F.when(~F.col("sale"), F.col("session_id")))),
}
PURCHASE_METRICS: dict[str, tuple[str, Callable[[], Column]]] = {
    "transactions": ("transactions", lambda: F.count_if("sale")),
    "totalRevenue": ("total_revenue", lambda: round_dec(_revenue(), 2)),
    "averagePurchaseRevenue": (
        "avg_purchase_revenue",
        lambda: round_dec(F.try_divide(_revenue().cast(MONEY), F.count_if("sale").cast("decimal(20,0)")), 2),
    ),
}
SESSION_METRICS: dict[str, tuple[str, Callable[[], Column]]] = {
    "sessions": ("sessions", lambda: F.count(F.lit(1))),
    "totalUsers": ("total_users", lambda: F.count_distinct("user_pseudo_id")),
    "engagedSessions": ("engaged_sessions", lambda: F.count_if("engaged")),
    "bounceRate": ("bounce_rate", lambda: _bounce(F.count(F.lit(1)), F.count_if("engaged"))),
    "averageSessionDuration": ("avg_session_duration", lambda: F.avg("duration_s")),
    "conversions": ("conversions", lambda: F.sum("conversions").cast("long")),
    "totalRevenue": ("total_revenue", lambda: round_dec(F.sum(money("revenue")), 2)),
}
SESSION_ONLY = frozenset(SESSION_METRICS) - frozenset(EVENT_METRICS) - frozenset(PURCHASE_METRICS)
SESSION_DIMENSIONS = ("device_category", "traffic_source", "operating_system")
EVENT_LEVEL_DIMENSIONS = frozenset({"event_name", "item_id", "item_name", "item_category", "transaction_id"})


def _revenue() -> Column:
    return F.sum(F.when(F.col("sale"), F.coalesce(money("revenue"), F.lit(0).cast(MONEY))).otherwise(F.lit(0).cast(MONEY)))


def run_report(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    start,
    end,
    dimension_filter: Column | None = None,
) -> DataFrame:
    """Aggregate named metrics over chosen dimensions for a period with an optional filter on events.

    ``utc_date`` is available as a dimension.  Engagement, bounce, duration and
    conversions are properties of whole sessions: a report with one of them counts
    every metric over sessions, by the device, channel and operating system each
    session began with.  A session metric asked with another dimension is refused,
    since a session spans several values of it.
    """
    known = {**SESSION_METRICS, **EVENT_METRICS, **PURCHASE_METRICS}
    unknown = [m for m in metrics if m not in known]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    by_session = any(m in SESSION_ONLY for m in metrics)
    mixed = [d for d in dimensions if (d not in SESSION_DIMENSIONS if by_session else d in EVENT_LEVEL_DIMENSIONS)]
    if mixed and (by_session or "sessions" in metrics):
        raise ValueError(f"session metrics cannot be split by event-level dimensions {mixed}")
    ev = _in_period(events, start, end)
    if dimension_filter is not None:
        ev = ev.where(dimension_filter)
    if by_session:
        missing = [m for m in metrics if m not in SESSION_METRICS]
        if missing:
            raise ValueError(f"metrics {missing} do not count sessions; ask for them in a report of their own")
        chosen, rows = SESSION_METRICS, session_facts(ev, start, end)
    else:
        chosen, rows = {**EVENT_METRICS, **PURCHASE_METRICS}, ev.withColumn("sale", F.lit(False))
        if any(m in PURCHASE_METRICS for m in metrics):
            sales = deduplicated_purchases(ev).withColumn("sale", F.lit(True))
            # a report on purchases alone has no rows for groups without one
            rows = sales if all(m in PURCHASE_METRICS for m in metrics) else rows.unionByName(sales)
        if "utc_date" in dimensions:
            rows = rows.withColumn("utc_date", utc_date())
    return rows.groupBy(*dimensions).agg(*[chosen[m][1]().alias(chosen[m][0]) for m in metrics])


def _estimated_distinct(column: str) -> Column:
    """HyperLogLog estimate of the distinct non-null values, sketched from their hashes."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(14))), F.lit(0)).cast("long")


def approx_daily_users(events: DataFrame, start, end) -> DataFrame:
    """Approximate distinct users and sessions per UTC day and channel (HyperLogLog), exact event counts.

    HLL sketches merge map-side and are a few kilobytes per group whatever the
    data volume; at this size estimates stay well inside a 5% error.
    """
    ev = _in_period(events, start, end)
    return ev.groupBy(utc_date().alias("event_date"), "traffic_source").agg(
        _estimated_distinct("user_pseudo_id").alias("users_estimate"),
        _estimated_distinct("session_id").alias("sessions_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


# Event-built report columns under the hosted service's header names, so the
# event-built and the pulled reports load into the same declared tables.
SERVICE_NAMES: dict[str, str] = {
    "event_name": "eventName",
    "traffic_source": "sessionDefaultChannelGroup",
    "device_category": "deviceCategory",
    "operating_system": "operatingSystem",
    "event_count": "eventCount",
    "total_users": "totalUsers",
    "bounce_rate": "bounceRate",
    "avg_session_duration": "averageSessionDuration",
    "total_revenue": "totalRevenue",
    "event_date": "date",
    "avg_purchase_revenue": "averagePurchaseRevenue",
    "engaged_sessions": "engagedSessions",
}


def stamp_lineage(report: DataFrame, extraction_date, start=None, end=None) -> DataFrame:
    """Rename a report's columns to the service's names and add its extraction date (and period)."""
    out = report.select(*[F.col(c).alias(SERVICE_NAMES.get(c, c)) for c in report.columns])
    out = out.withColumn("extraction_date", F.lit(str(extraction_date)).cast("date"))
    if start is not None:
        out = out.withColumns(
            {
                "date_range_start": F.lit(str(start)).cast("date"),
                "date_range_end": F.lit(str(end)).cast("date"),
            }
        )
    return out


def event_reports(events: DataFrame, start, end, as_of, facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four reports of the period computed from events, stamped with lineage.

    ``facts`` (the period's session facts, for instance read back from a
    written table) feeds both session-grained reports; built here when absent.
    """
    facts = session_facts(events, start, end) if facts is None else facts
    return {
        "funnel_events": stamp_lineage(report_funnel_events(events, start, end), as_of, start, end),
        "session_overview": stamp_lineage(report_session_overview(facts), as_of),
        "daily_revenue": stamp_lineage(report_daily_revenue(events, start, end), as_of),
        "device_breakdown": stamp_lineage(report_device_breakdown(facts), as_of),
    }


# DuckDB statements over a view ``shop_events`` for the default period
# 2024-03-01..2024-05-30, used by the tests as references.
_PERIOD_SQL = "timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000"

KEPT_PURCHASES_SQL = f"""
SELECT * FROM shop_events WHERE event_name = 'purchase' AND transaction_id IS NULL AND {_PERIOD_SQL}
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
    ORDER BY timestamp_ms ASC NULLS LAST, received_at ASC NULLS LAST, revenue ASC NULLS LAST) AS rn
  FROM shop_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND {_PERIOD_SQL})
WHERE rn = 1
"""

REPORT_DAILY_REVENUE_SQL = f"""
WITH k AS ({KEPT_PURCHASES_SQL}),
g AS (
  SELECT make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS event_date,
    sum(CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END::DECIMAL(18,6)) AS rev,
    count(*) AS transactions
  FROM k GROUP BY 1)
SELECT event_date, round(rev, 2)::DOUBLE AS total_revenue, transactions::BIGINT AS transactions,
  round(rev / transactions, 2)::DOUBLE AS avg_purchase_revenue
FROM g ORDER BY event_date
"""

REPORT_FUNNEL_EVENTS_SQL = f"""
SELECT event_name, traffic_source, device_category, count(*)::BIGINT AS event_count,
  count(DISTINCT user_pseudo_id)::BIGINT AS total_users
FROM shop_events
WHERE {_PERIOD_SQL} AND event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY ALL
"""

RUN_REPORT_SQL = f"""
SELECT make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS utc_date, traffic_source,
  count(*)::BIGINT AS event_count, count(DISTINCT user_pseudo_id)::BIGINT AS total_users,
  count(DISTINCT session_id)::BIGINT AS sessions
FROM shop_events
WHERE {_PERIOD_SQL} AND event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY ALL
"""

SESSION_FACTS_SQL = f"""
WITH e AS (SELECT * FROM shop_events WHERE session_id IS NOT NULL AND {_PERIOD_SQL}),
f AS (
  SELECT session_id, user_pseudo_id, device_category, traffic_source, operating_system FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp_ms,
      device_category ASC NULLS LAST, traffic_source ASC NULLS LAST, operating_system ASC NULLS LAST,
      user_pseudo_id ASC NULLS LAST) AS rn FROM e) WHERE rn = 1),
t AS (SELECT session_id, min(timestamp_ms) AS t0, max(timestamp_ms) AS t1, count(*) AS events FROM e GROUP BY 1),
p AS (
  SELECT session_id, count(*) AS conversions,
    sum(CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END::DECIMAL(18,6)) AS rev
  FROM ({KEPT_PURCHASES_SQL}) WHERE session_id IS NOT NULL GROUP BY 1)
SELECT t.session_id, f.user_pseudo_id, f.device_category, f.traffic_source, f.operating_system,
  make_timestamp(t.t0 * 1000) AS first_ts, (t.t1 - t.t0) / 1000.0 AS duration_s, t.events::BIGINT AS events,
  coalesce(p.conversions, 0)::BIGINT AS conversions, round(coalesce(p.rev, 0), 2)::DOUBLE AS revenue,
  ((t.t1 - t.t0) / 1000.0 > 10 OR coalesce(p.conversions, 0) > 0) AS engaged
FROM t JOIN f USING (session_id) LEFT JOIN p USING (session_id)
"""

REPORT_SESSION_OVERVIEW_SQL = f"""
WITH f AS ({SESSION_FACTS_SQL})
SELECT traffic_source, device_category, count(*)::BIGINT AS sessions,
  count(DISTINCT user_pseudo_id)::BIGINT AS total_users,
  1 - count(*) FILTER (WHERE engaged) / count(*) AS bounce_rate,
  avg(duration_s) AS avg_session_duration, sum(conversions)::BIGINT AS conversions,
  round(sum(revenue::DECIMAL(18,6)), 2)::DOUBLE AS total_revenue
FROM f GROUP BY ALL
"""

REPORT_DEVICE_BREAKDOWN_SQL = f"""
WITH f AS ({SESSION_FACTS_SQL})
SELECT device_category, operating_system, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE engaged)::BIGINT AS engaged_sessions, sum(conversions)::BIGINT AS conversions,
  round(sum(revenue::DECIMAL(18,6)), 2)::DOUBLE AS total_revenue,
  1 - count(*) FILTER (WHERE engaged) / count(*) AS bounce_rate,
  ((2 * sum(conversions) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS conversion_rate
FROM f GROUP BY ALL
"""
