"""Dashboard marts over the four report tables.

Report tables are small pre-aggregates (segments x days), so grand totals are
one-row global aggregates cross-joined back, and the daily series uses an
ordered window over dates.  Rates and money are averaged and divided as exact
decimals and rounded half-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import clean_double, dec_ratio, int_ratio, round_dec
from shopfunnel.functions.stages import stage_order
from shopfunnel.schema import STAGE_NAMES

CHANNEL = "sessionDefaultChannelGroup"
DEVICE = "deviceCategory"
EXACT = "decimal(38,18)"


def exact(c: Column | str) -> Column:
    """A stored rate or amount as an exact decimal (18 places); NaN becomes null."""
    return clean_double(c).try_cast(EXACT)


def _to_hundredths(c: Column | str) -> Column:
    return (F.round(exact(c), 2) * 100).cast("long")


def mart_funnel_conversion(funnel_events: DataFrame) -> DataFrame:
    """Users and events per (event, channel, device) as a percentage of the device's starting users."""
    g = funnel_events.groupBy("eventName", CHANNEL, DEVICE).agg(
        F.sum("totalUsers").alias("users"), F.sum("eventCount").alias("events")
    )
    starts = (
        funnel_events.where((F.col("eventName") == "session_start") & F.col(DEVICE).isNotNull())
        .groupBy(DEVICE)
        .agg(F.sum("totalUsers").alias("start_users"))
    )
    latest = funnel_events.agg(F.max("extraction_date").alias("extraction_date"))
    j = g.join(starts, DEVICE, "left").crossJoin(latest)
    return j.select(
        stage_order("eventName").alias("stage_order"),
        F.col("eventName").alias("stage"),
        F.col(CHANNEL).alias("traffic_source"),
        F.col(DEVICE).alias("device_category"),
        F.col("users").cast("long").alias("users"),
        F.col("events").cast("long").alias("events"),
        F.col("start_users").cast("long").alias("start_users"),
        int_ratio("users", "start_users", 2).alias("cumulative_rate_pct"),
        "extraction_date",
    )


def mart_channel_performance(session_overview: DataFrame) -> DataFrame:
    """Per channel and device: volumes, bounce, duration, revenue, conversion and revenue share."""
    g = session_overview.groupBy(CHANNEL, DEVICE).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("totalUsers").alias("users"),
        F.sum(exact("bounceRate")).alias("bounce_sum"),
        F.count(exact("bounceRate")).alias("bounce_n"),
        F.sum(exact("averageSessionDuration")).alias("dur_sum"),
        F.count(exact("averageSessionDuration")).alias("dur_n"),
        F.sum("conversions").alias("conversions"),
        F.sum(exact("totalRevenue")).alias("revenue"),
        F.max("extraction_date").alias("extraction_date"),
    )
    total = session_overview.agg(F.sum(exact("totalRevenue")).alias("all_revenue"))
    j = g.crossJoin(total)
    return j.select(
        F.col(CHANNEL).alias("traffic_source"),
        F.col(DEVICE).alias("device_category"),
        F.col("sessions").cast("long").alias("sessions"),
        F.col("users").cast("long").alias("users"),
        dec_ratio("bounce_sum", "bounce_n", 2, scale=100).alias("bounce_rate_pct"),
        dec_ratio("dur_sum", "dur_n", 0).alias("avg_duration_s"),
        F.col("conversions").cast("long").alias("conversions"),
        round_dec("revenue", 2).alias("revenue_usd"),
        int_ratio("conversions", "sessions", 2).alias("conversion_rate_pct"),
        dec_ratio("revenue", "sessions", 2).alias("revenue_per_session"),
        dec_ratio("revenue", "all_revenue", 2, scale=100).alias("revenue_share_pct"),
        "extraction_date",
    )


def mart_daily_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Daily revenue with a 7-row moving mean, day-over-day change and a fall-of-30% flag.

    The frame and the lag count rows, not days; the first rows use a shorter frame.
    """
    days = daily_revenue.groupBy("date").agg(
        F.sum(exact("totalRevenue")).alias("rev_raw"),
        F.sum("transactions").alias("transactions"),
        F.max(exact("averagePurchaseRevenue")).alias("aov_raw"),
    )
    # one row per date: a single ordered window over a bounded series
    w = Window.orderBy("date")
    rev = F.round("rev_raw", 2)
    with_prev = days.select(
        "date",
        rev.alias("rev"),
        "transactions",
        "aov_raw",
        F.avg(rev).over(w.rowsBetween(-6, 0)).alias("mean7"),
        F.lag(rev).over(w).alias("prev"),
    )
    # whole cents, so that neither the percentage nor the flag depends on a rounded ratio
    cents, before = ((F.col(c) * 100).cast("long") for c in ("rev", "prev"))
    valid = F.col("prev").isNotNull() & (F.col("prev") != 0)
    return with_prev.select(
        F.col("date").alias("event_date"),
        F.col("rev").cast("double").alias("revenue"),
        F.col("transactions").cast("long").alias("transactions"),
        round_dec("aov_raw", 2).alias("avg_order_value"),
        round_dec("mean7", 2).alias("moving_avg_7"),
        F.when(valid, int_ratio(cents - before, before, 1)).alias("change_pct"),
        F.coalesce(valid & (10 * (cents - before) * F.signum(before).cast("long") < -3 * F.abs(before)), F.lit(False)).alias("anomaly"),
    ).orderBy("event_date")


def mart_device_kpis(device_breakdown: DataFrame, baseline: str = "desktop") -> DataFrame:
    """Per device: totals, bounce, conversion, engagement, order value, revenue share, ratio to desktop.

    Conversion is the unweighted mean of the per-OS rates; with no baseline row
    the result is empty.
    """
    g = device_breakdown.groupBy(DEVICE).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("engagedSessions").alias("engaged_sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum(exact("totalRevenue")).alias("rev_raw"),
        F.sum(exact("bounceRate")).alias("bounce_sum"),
        F.count(exact("bounceRate")).alias("bounce_n"),
        F.sum(exact("conversion_rate")).alias("conv_sum"),
        F.count(exact("conversion_rate")).alias("conv_n"),
    )
    g = g.select(
        "*",
        F.round("rev_raw", 2).alias("revenue"),
        dec_ratio("conv_sum", "conv_n", 2).alias("conversion_rate_pct"),
    )
    total = g.agg(F.sum("revenue").alias("all_revenue"))
    base = g.where(F.col(DEVICE) == baseline).select(_to_hundredths("conversion_rate_pct").alias("base_conv"))
    j = g.crossJoin(total).crossJoin(base)
    mine = _to_hundredths("conversion_rate_pct")
    return j.select(
        F.col(DEVICE).alias("device_category"),
        F.col("sessions").cast("long").alias("sessions"),
        F.col("engaged_sessions").cast("long").alias("engaged_sessions"),
        F.col("conversions").cast("long").alias("conversions"),
        F.col("revenue").cast("double").alias("revenue"),
        dec_ratio("bounce_sum", "bounce_n", 2, scale=100).alias("bounce_rate_pct"),
        "conversion_rate_pct",
        int_ratio("engaged_sessions", "sessions", 2).alias("engagement_rate_pct"),
        dec_ratio("rev_raw", "conversions", 2).alias("avg_order_value"),
        dec_ratio("revenue", "all_revenue", 2, scale=100).alias("revenue_share_pct"),
        int_ratio(F.col("base_conv"), mine, 2, scale=1).alias("ratio_vs_desktop"),
    )


def mart_executive_summary(
    daily_revenue: DataFrame, session_overview: DataFrame, device_kpis: DataFrame
) -> DataFrame:
    """Exactly one row of headline figures, period and freshness."""
    dr = daily_revenue.agg(
        F.sum(exact("totalRevenue")).alias("rev_raw"),
        F.sum("transactions").alias("transactions"),
        F.min("date").alias("period_start"),
        F.max("date").alias("period_end"),
        F.max("extraction_date").alias("last_extraction"),
    )
    so = session_overview.agg(F.sum("sessions").alias("sessions"), F.sum("totalUsers").alias("users"))
    dk = device_kpis.agg(
        F.max(F.when(F.col("device_category") == "desktop", F.col("conversion_rate_pct"))).alias("d"),
        F.max(F.when(F.col("device_category") == "mobile", F.col("conversion_rate_pct"))).alias("m"),
    )
    j = dr.crossJoin(so).crossJoin(dk)
    return j.select(
        round_dec("rev_raw", 2).alias("revenue_total"),
        F.col("transactions").cast("long").alias("transactions"),
        F.col("sessions").cast("long").alias("sessions"),
        F.col("users").cast("long").alias("users"),
        int_ratio("transactions", "sessions", 2).alias("conversion_pct"),
        dec_ratio("rev_raw", "transactions", 2).alias("avg_order_value"),
        F.col("d").alias("desktop_conversion_pct"),
        F.col("m").alias("mobile_conversion_pct"),
        int_ratio(_to_hundredths("d"), _to_hundredths("m"), 1, scale=1).alias("ratio_desktop_mobile"),
        "period_start",
        "period_end",
        "last_extraction",
    )


def funnel_by_device(funnel_events: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """The report funnel summed over channels per stage and device, rates recomputed from the sums."""
    fe = funnel_events.where(F.col("eventName").isin(list(STAGE_NAMES)))
    if channels is not None:
        fe = fe.where(F.col(CHANNEL).isin(list(channels)))
    g = fe.groupBy("eventName", DEVICE).agg(F.sum("totalUsers").alias("users"))
    starts = (
        fe.where((F.col("eventName") == "session_start") & F.col(DEVICE).isNotNull())
        .groupBy(DEVICE)
        .agg(F.sum("totalUsers").alias("start_users"))
    )
    j = g.join(starts, DEVICE, "left")
    return j.select(
        stage_order("eventName").alias("stage_order"),
        F.col("eventName").alias("stage"),
        F.col(DEVICE).alias("device_category"),
        F.col("users").cast("long").alias("users"),
        F.col("start_users").cast("long").alias("start_users"),
        int_ratio("users", "start_users", 2).alias("cumulative_rate_pct"),
    )


def channel_rollup(session_overview: DataFrame) -> DataFrame:
    """Revenue, revenue share and revenue per user by channel (devices summed)."""
    g = session_overview.groupBy(CHANNEL).agg(
        F.sum(exact("totalRevenue")).alias("rev_raw"), F.sum("totalUsers").alias("users")
    )
    total = g.agg(F.sum("rev_raw").alias("all_revenue"))
    j = g.crossJoin(total)
    return j.select(
        F.col(CHANNEL).alias("traffic_source"),
        round_dec("rev_raw", 2).alias("revenue"),
        F.col("users").cast("long").alias("users"),
        dec_ratio("rev_raw", "all_revenue", 2, scale=100).alias("revenue_share_pct"),
        dec_ratio("rev_raw", "users", 2).alias("revenue_per_user"),
    )


def ratio_status(executive_summary: DataFrame, red: float = 2.0, orange: float = 1.5) -> DataFrame:
    """Traffic-light band of the desktop-to-mobile conversion ratio (compared as rounded)."""
    r = F.col("ratio_desktop_mobile")
    return executive_summary.select(
        r.alias("ratio_desktop_mobile"),
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r >= red, "red")
        .when(r >= orange, "orange")
        .otherwise("green")
        .alias("status"),
    )
