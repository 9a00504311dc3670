"""Whether visitors come in well and come back: entry pages, active users and cohorts of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, dec_ratio, int_ratio, money, round_dec
from shopfunnel.operators.events import date_range_filter, deduplicated_purchases, utc_date
from shopfunnel.operators.reports import KEPT_PURCHASES_SQL, SESSION_FACTS_SQL, session_facts

ACTIVE_DAYS = (1, 7, 28)


def landing_page_performance(events: DataFrame, start, end) -> DataFrame:
    """Sessions, bounces, product views and sales by the page on which sessions began.

    A session's page is that of its earliest start with a page, without query and fragment;
    sessions without one form a group of their own.
    """
    timed = events.where(date_range_filter(start, end) & F.col("session_id").isNotNull())
    start_page = F.when((F.col("event_name") == "session_start") & F.col("landing_page").isNotNull(), F.struct("timestamp_ms", "landing_page"))
    visits = timed.groupBy("session_id").agg(F.min(start_page).alias("entry"), F.max((F.col("event_name") == "view_item").cast("int")).alias("viewed"))
    visits = visits.select("session_id", "viewed", F.regexp_extract("entry.landing_page", "^[^?#]*", 0).alias("landing_path"))
    pages = session_facts(events, start, end).join(visits, "session_id").groupBy("landing_path").agg(
        F.count("*").alias("sessions"),
        F.count_if("engaged").alias("engaged"),
        F.sum("viewed").alias("viewed"),
        F.sum("conversions").alias("conversions"),
        F.sum(money("revenue")).alias("revenue"),
    )
    return pages.select(
        "landing_path",
        "sessions",
        (1 - F.col("engaged") / F.col("sessions")).alias("bounce_rate"),
        int_ratio("viewed", "sessions", 2).alias("view_rate_pct"),
        "conversions",
        round_dec("revenue", 2).alias("total_revenue"),
    )


def active_users(events: DataFrame, start, end) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 days by date and device; the null device stands for all rows.

    Every day on which a user is seen keeps the user active until the next one, or until the
    window has passed.  So a date's users are a running sum of beginnings and ends, and no row
    is repeated for each day of a window.
    """
    rows = events.where(date_range_filter(start, end)).select("device_category", "user_pseudo_id", utc_date().alias("day")).distinct()
    devices = rows.where("device_category IS NOT NULL").select("device_category").distinct()
    everything = F.lit(None).cast("string").alias("device_category")
    days = rows.where("device_category IS NOT NULL").union(rows.select(everything, "user_pseudo_id", "day")).where("user_pseudo_id IS NOT NULL").distinct()
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("device_category", "user_pseudo_id").orderBy("day")))
    turns = [
        F.struct(day.alias("day"), *[F.lit(step if n == length else 0).alias(f"active_{n}d") for n in ACTIVE_DAYS])
        for length in ACTIVE_DAYS
        for day, step in ((F.col("day"), 1), (F.least("next", F.date_add("day", length)), -1))
    ]
    names = [f"active_{n}d" for n in ACTIVE_DAYS]
    changes = days.select("device_category", F.inline(F.array(*turns))).groupBy("device_category", "day").agg(*[F.sum(n).alias(n) for n in names])
    dates = F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("event_date")
    every_date = devices.union(events.sparkSession.range(1).select(everything)).select("device_category", dates)
    same = F.col("c.device_category").eqNullSafe(F.col("d.device_category")) & (F.col("day") == F.col("event_date"))
    so_far = Window.partitionBy("d.device_category").orderBy("event_date")
    counted = every_date.alias("d").join(changes.alias("c"), same, "left").select(
        "event_date", "d.device_category", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    )
    return counted.withColumn("stickiness_pct", int_ratio("active_1d", "active_28d", 1))


def buyer_cohorts(events: DataFrame, start, end) -> DataFrame:
    """Buyers by the week of their first purchase, followed week by week to the end of the period.

    Counts and revenue are taken once, in the week in which they arise, and then summed up along each cohort.
    """
    bought = deduplicated_purchases(events.where(date_range_filter(start, end))).where("user_pseudo_id IS NOT NULL")
    days = bought.groupBy("user_pseudo_id", utc_date().alias("day")).agg(F.sum(F.coalesce(money("revenue"), F.lit(0).cast(MONEY))).alias("revenue"))
    user = Window.partitionBy("user_pseudo_id").orderBy("day")
    week = F.to_date(F.date_trunc("week", "day"))
    days = days.select(
        week.alias("week"),
        F.first(week).over(user).alias("cohort_week"),
        F.row_number().over(user).alias("nth"),
        F.lag(week).over(user).alias("before"),
        "revenue",
    )
    weeks = days.groupBy("cohort_week", "week").agg(
        F.count_if(F.col("nth") == 1).alias("new"),
        F.count_if(~F.col("before").eqNullSafe(F.col("week"))).alias("active_buyers"),
        F.count_if(F.col("nth") == 2).alias("again"),
        F.sum("revenue").alias("revenue"),
    )
    last = F.to_date(F.date_trunc("week", F.lit(str(end)).cast("date")))
    every_week = weeks.select("cohort_week").distinct().select("cohort_week", F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    so_far = Window.partitionBy("cohort_week").orderBy("week")
    followed = every_week.join(weeks, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        F.sum("new").over(so_far).alias("buyers"),
        F.coalesce("active_buyers", F.lit(0)).alias("active_buyers"),
        F.sum("again").over(so_far).alias("repeat_buyers"),
        F.sum("revenue").over(so_far).alias("revenue"),
    )
    return followed.select("cohort_week", "week_number", "buyers", "active_buyers", "repeat_buyers", dec_ratio("revenue", "buyers", 2).alias("revenue_per_buyer"))


# DuckDB statements over a view ``shop_events``, used by the tests as references.
_TIMED_SQL = "SELECT *, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day FROM shop_events WHERE timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000"

LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH f AS ({SESSION_FACTS_SQL}), e AS ({_TIMED_SQL}),
s AS (
  SELECT f.*, EXISTS (FROM e WHERE e.session_id = f.session_id AND event_name = 'view_item') AS viewed, p.landing_page
  FROM f LEFT JOIN (
    SELECT session_id, landing_page, row_number() OVER (PARTITION BY session_id ORDER BY timestamp_ms, landing_page) AS nth
    FROM e WHERE event_name = 'session_start' AND landing_page IS NOT NULL) p ON p.session_id = f.session_id AND nth = 1)
SELECT split_part(split_part(landing_page, '?', 1), '#', 1) AS landing_path, count(*) AS sessions,
  1 - count(*) FILTER (WHERE engaged) / count(*) AS bounce_rate,
  ((2 * count(*) FILTER (WHERE viewed) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS view_rate_pct,
  sum(conversions)::BIGINT AS conversions, round(sum(revenue::DECIMAL(18,6)), 2)::DOUBLE AS total_revenue
FROM s GROUP BY 1
"""

ACTIVE_USERS_SQL = f"""
WITH e AS (SELECT DISTINCT device_category, user_pseudo_id, day FROM ({_TIMED_SQL})),
d AS (SELECT DISTINCT device_category AS device FROM e WHERE device_category IS NOT NULL UNION ALL SELECT NULL),
t AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-05-30', INTERVAL 1 DAY)) AS DATE) AS event_date),
c AS (
  SELECT event_date, device, count(DISTINCT user_pseudo_id) FILTER (WHERE day = event_date) AS active_1d,
    count(DISTINCT user_pseudo_id) FILTER (WHERE day > event_date - 7) AS active_7d, count(DISTINCT user_pseudo_id) AS active_28d
  FROM t CROSS JOIN d LEFT JOIN e ON (device IS NULL OR device_category = device) AND day <= event_date AND day > event_date - 28
  GROUP BY 1, 2)
SELECT event_date, device AS device_category, active_1d, active_7d, active_28d,
  CASE WHEN active_28d > 0 THEN ((2 * active_1d * 1000 + active_28d) // (2 * active_28d)) / 10.0 END AS stickiness_pct
FROM c
"""

BUYER_COHORTS_SQL = f"""
WITH p AS (
  SELECT user_pseudo_id AS buyer, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day,
    CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END::DECIMAL(18,6) AS revenue
  FROM ({KEPT_PURCHASES_SQL}) WHERE user_pseudo_id IS NOT NULL),
u AS (SELECT buyer, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM p GROUP BY 1),
w AS (SELECT DISTINCT cohort_week, unnest(range(0, (DATE '2024-05-30' - cohort_week) // 7 + 1)) AS week_number FROM u),
b AS (
  SELECT w.cohort_week, week_number, u.buyer, count(DISTINCT day) AS days, coalesce(sum(revenue), 0) AS revenue,
    coalesce(bool_or(day >= w.cohort_week + 7 * week_number::INT), false) AS active
  FROM w JOIN u USING (cohort_week) LEFT JOIN p ON p.buyer = u.buyer AND day < w.cohort_week + 7 * week_number::INT + 7
  GROUP BY 1, 2, 3)
SELECT cohort_week, week_number::INT AS week_number, count(*) AS buyers, count(*) FILTER (WHERE active) AS active_buyers,
  count(*) FILTER (WHERE days > 1) AS repeat_buyers,
  ((2 * (sum(revenue) * 1000000)::HUGEINT + 10000 * count(*)) // (20000 * count(*)))::DOUBLE / 100 AS revenue_per_buyer
FROM b GROUP BY 1, 2
"""
