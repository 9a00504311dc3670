"""The five dashboard marts as SQL view definitions over the report tables.

A dashboard's own session needs no more than these statements.  They give the rows of the
functions in :mod:`shopfunnel.operators.marts`, but are resolved anew by every reader, so they
show whatever the report tables hold by then.
"""

from __future__ import annotations

from collections.abc import Mapping

from shopfunnel.schema import STAGE_NAMES


def _exact(column: str) -> str:
    return f"TRY_CAST({column} AS DECIMAL(38, 18))"


def _count_ratio(part: str, whole: str, places: int, scale: int = 100) -> str:
    """A rounded ratio of whole numbers, halves away from zero; null when ``whole`` is 0."""
    unit = 10**places
    return (
        f"sign({part}) * sign({whole}) * ((2 * abs({part}) * {scale * unit} + abs({whole})) DIV nullif(2 * abs({whole}), 0)) / {unit}D"
    )


def _ratio(part: str, whole: str, places: int, scale: int = 1) -> str:
    """The same of decimals."""
    return f"CAST(round(try_divide(CAST({part} AS DECIMAL(26, 12)), CAST({whole} AS DECIMAL(26, 12))) * {scale}, {places}) AS DOUBLE)"


def _hundredths(column: str) -> str:
    return f"CAST(round({_exact(column)}, 2) * 100 AS BIGINT)"


def mart_definitions(tables: Mapping[str, str]) -> dict[str, str]:
    """The statement of each mart, in the order in which they can be created.

    ``tables`` gives each report table as it is written in SQL: its name in the catalog or a
    ``parquet.`` path.  The executive summary reads the device view by name.
    """
    stages = ", ".join(f"'{s}'" for s in STAGE_NAMES)
    return {
        "mart_funnel_conversion": f"""
SELECT CAST(nullif(array_position(array({stages}), stage), 0) AS INT) AS stage_order, stage, traffic_source, device_category,
  users, events, start_users, {_count_ratio("users", "start_users", 2)} AS cumulative_rate_pct, extraction_date
FROM (SELECT eventName AS stage, sessionDefaultChannelGroup AS traffic_source, deviceCategory AS device_category,
    sum(totalUsers) AS users, sum(eventCount) AS events FROM {tables["funnel_events"]} GROUP BY 1, 2, 3)
  LEFT JOIN (SELECT deviceCategory AS device, sum(totalUsers) AS start_users FROM {tables["funnel_events"]}
    WHERE eventName = 'session_start' GROUP BY 1) ON device_category = device
  CROSS JOIN (SELECT max(extraction_date) AS extraction_date FROM {tables["funnel_events"]})""",
        "mart_channel_performance": f"""
SELECT traffic_source, device_category, sessions, users, {_ratio("bounce", "bounces", 2, 100)} AS bounce_rate_pct,
  {_ratio("duration", "durations", 0)} AS avg_duration_s, conversions, CAST(round(revenue, 2) AS DOUBLE) AS revenue_usd,
  {_count_ratio("conversions", "sessions", 2)} AS conversion_rate_pct, {_ratio("revenue", "sessions", 2)} AS revenue_per_session,
  {_ratio("revenue", "all_revenue", 2, 100)} AS revenue_share_pct, extraction_date
FROM (SELECT sessionDefaultChannelGroup AS traffic_source, deviceCategory AS device_category, sum(sessions) AS sessions,
    sum(totalUsers) AS users, sum({_exact("bounceRate")}) AS bounce, count({_exact("bounceRate")}) AS bounces,
    sum({_exact("averageSessionDuration")}) AS duration, count({_exact("averageSessionDuration")}) AS durations,
    sum(conversions) AS conversions, sum({_exact("totalRevenue")}) AS revenue, max(extraction_date) AS extraction_date
    FROM {tables["session_overview"]} GROUP BY 1, 2)
  CROSS JOIN (SELECT sum({_exact("totalRevenue")}) AS all_revenue FROM {tables["session_overview"]})""",
        "mart_daily_revenue": f"""
SELECT event_date, CAST(revenue AS DOUBLE) AS revenue, transactions, CAST(round(order_value, 2) AS DOUBLE) AS avg_order_value,
  CAST(round(mean, 2) AS DOUBLE) AS moving_avg_7, {_count_ratio("(cents - before)", "before", 1)} AS change_pct,
  coalesce(before <> 0 AND 10 * (cents - before) * sign(before) < -3 * abs(before), FALSE) AS anomaly
FROM (SELECT *, CAST(revenue * 100 AS BIGINT) AS cents, CAST(lag(revenue) OVER (ORDER BY event_date) * 100 AS BIGINT) AS before,
    avg(revenue) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS mean
  FROM (SELECT date AS event_date, round(sum({_exact("totalRevenue")}), 2) AS revenue, sum(transactions) AS transactions,
      max({_exact("averagePurchaseRevenue")}) AS order_value FROM {tables["daily_revenue"]} GROUP BY 1))""",
        "mart_device_kpis": f"""
WITH d AS (
  SELECT *, round(exact_revenue, 2) AS revenue, {_ratio("rate", "rates", 2)} AS conversion_rate_pct
  FROM (SELECT deviceCategory AS device_category, sum(sessions) AS sessions, sum(engagedSessions) AS engaged_sessions,
    sum(conversions) AS conversions, sum({_exact("totalRevenue")}) AS exact_revenue,
    sum({_exact("bounceRate")}) AS bounce, count({_exact("bounceRate")}) AS bounces,
    sum({_exact("conversion_rate")}) AS rate, count({_exact("conversion_rate")}) AS rates
    FROM {tables["device_breakdown"]} GROUP BY 1))
SELECT device_category, sessions, engaged_sessions, conversions, CAST(revenue AS DOUBLE) AS revenue,
  {_ratio("bounce", "bounces", 2, 100)} AS bounce_rate_pct, conversion_rate_pct,
  {_count_ratio("engaged_sessions", "sessions", 2)} AS engagement_rate_pct, {_ratio("exact_revenue", "conversions", 2)} AS avg_order_value,
  {_ratio("revenue", "all_revenue", 2, 100)} AS revenue_share_pct, {_count_ratio("desktop", _hundredths("conversion_rate_pct"), 2, 1)} AS ratio_vs_desktop
FROM d CROSS JOIN (SELECT sum(revenue) AS all_revenue FROM d)
  CROSS JOIN (SELECT {_hundredths("conversion_rate_pct")} AS desktop FROM d WHERE device_category = 'desktop')""",
        "mart_executive_summary": f"""
SELECT CAST(round(revenue, 2) AS DOUBLE) AS revenue_total, transactions, sessions, users,
  {_count_ratio("transactions", "sessions", 2)} AS conversion_pct, {_ratio("revenue", "transactions", 2)} AS avg_order_value,
  desktop AS desktop_conversion_pct, mobile AS mobile_conversion_pct,
  {_count_ratio(_hundredths("desktop"), _hundredths("mobile"), 1, 1)} AS ratio_desktop_mobile, period_start, period_end, last_extraction
FROM (SELECT sum({_exact("totalRevenue")}) AS revenue, sum(transactions) AS transactions, min(date) AS period_start,
    max(date) AS period_end, max(extraction_date) AS last_extraction FROM {tables["daily_revenue"]})
  CROSS JOIN (SELECT sum(sessions) AS sessions, sum(totalUsers) AS users FROM {tables["session_overview"]})
  CROSS JOIN (SELECT max(conversion_rate_pct) FILTER (WHERE device_category = 'desktop') AS desktop,
    max(conversion_rate_pct) FILTER (WHERE device_category = 'mobile') AS mobile FROM mart_device_kpis)""",
    }
