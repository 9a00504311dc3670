"""Event timing reports: how late events reach the collector, and how often the
client-tagged ``event_date`` disagrees with the UTC date of the event time.

Both are single-pass partial aggregations (map-side combine, then one shuffle
of a few rows per group), so a hot day or device costs no more than any
other.  Lags are counted in fixed bands rather than as exact percentiles: an
exact percentile buffers every value of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import int_ratio
from shopfunnel.operators.events import utc_date

US_PER_HOUR = 3_600_000_000
US_PER_DAY = 24 * US_PER_HOUR


def lag_micros() -> Column:
    """Receive time minus event time, in microseconds; negative when the client clock runs ahead."""
    return F.unix_micros(F.col("received_at")) - F.col("timestamp_ms") * F.lit(1000)


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC event date: events by receive lag band, the share received an hour or more late, and the largest lag.

    Bands: ``ahead`` (received before the event time), ``within_hour``,
    ``within_day`` (1 to 24 hours) and ``after_day`` (24 hours or more).
    Rows without an event or receive time are left out.  The largest lag in
    hours (two decimals, half away from zero) sizes a stream watermark.
    """
    lag = F.col("lag_us")
    timed = events.where(F.col("timestamp_ms").isNotNull() & F.col("received_at").isNotNull()).select(
        utc_date().alias("utc_date"), lag_micros().alias("lag_us")
    )
    per_day = timed.groupBy("utc_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if((lag >= 0) & (lag < US_PER_HOUR)).alias("within_hour"),
        F.count_if((lag >= US_PER_HOUR) & (lag < US_PER_DAY)).alias("within_day"),
        F.count_if(lag >= US_PER_DAY).alias("after_day"),
        F.max(lag).alias("max_lag_us"),
    )
    return per_day.select(
        "utc_date",
        "events",
        "ahead",
        "within_hour",
        "within_day",
        "after_day",
        int_ratio(F.col("within_day") + F.col("after_day"), "events", 2).alias("late_pct"),
        int_ratio("max_lag_us", F.lit(US_PER_HOUR), 2, scale=1).alias("max_lag_hours"),
    )


def event_date_mismatch(events: DataFrame) -> DataFrame:
    """Per device: events whose client ``event_date`` differs from the UTC date of their time.

    Counts rows with both an event time and an ``event_date``; the tagged date
    is compared as text with the UTC date written ``YYYY-MM-DD``.  Mismatches
    are split into a tagged date one day ahead of UTC (clients east of UTC
    after their midnight), one day behind (west of UTC) and other (wrong or
    unreadable dates).
    """
    utc = utc_date()
    tagged = F.try_to_date(F.col("event_date"), "yyyy-MM-dd")
    rows = events.where(F.col("timestamp_ms").isNotNull() & F.col("event_date").isNotNull()).select(
        "device_category",
        (F.col("event_date") != F.date_format(utc, "yyyy-MM-dd")).alias("off"),
        F.date_diff(tagged, utc).alias("days"),
    )
    off = F.col("off")
    per_device = rows.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(off).alias("mismatched"),
        F.count_if(off & (F.col("days") == 1)).alias("day_ahead"),
        F.count_if(off & (F.col("days") == -1)).alias("day_behind"),
    )
    return per_device.select(
        "device_category",
        "events",
        "mismatched",
        int_ratio("mismatched", "events", 2).alias("mismatch_pct"),
        "day_ahead",
        "day_behind",
        (F.col("mismatched") - F.col("day_ahead") - F.col("day_behind")).alias("other"),
    )


# Brute-force DuckDB statements over the raw tables, for testing the two reports.
# Rates are rounded half away from zero with integer arithmetic, as in the Spark form.

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS utc_date,
         epoch_us(received_at)::HUGEINT - timestamp_ms::HUGEINT * 1000 AS lag
  FROM shop_events WHERE timestamp_ms IS NOT NULL AND received_at IS NOT NULL),
d AS (
  SELECT utc_date, count(*) AS events,
    count(*) FILTER (WHERE lag < 0) AS ahead,
    count(*) FILTER (WHERE lag >= 0 AND lag < 3600000000) AS within_hour,
    count(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS within_day,
    count(*) FILTER (WHERE lag >= 86400000000) AS after_day,
    max(lag) AS max_lag
  FROM t GROUP BY 1)
SELECT utc_date, events, ahead, within_hour, within_day, after_day,
  ((2 * (within_day + after_day) * 10000 + events) // (2 * events)) / 100.0 AS late_pct,
  sign(max_lag) * ((2 * abs(max_lag) * 100 + 3600000000) // 7200000000) / 100.0 AS max_lag_hours
FROM d
"""

EVENT_DATE_MISMATCH_SQL = """
WITH t AS (
  SELECT device_category, event_date,
    make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS u
  FROM shop_events WHERE timestamp_ms IS NOT NULL AND event_date IS NOT NULL),
c AS (
  SELECT device_category, event_date <> strftime(u, '%Y-%m-%d') AS off,
    date_diff('day', u, try_strptime(event_date, '%Y-%m-%d')::DATE) AS days
  FROM t),
d AS (
  SELECT device_category, count(*) AS events, count(*) FILTER (WHERE off) AS mismatched,
    count(*) FILTER (WHERE off AND days = 1) AS day_ahead,
    count(*) FILTER (WHERE off AND days = -1) AS day_behind
  FROM c GROUP BY 1)
SELECT device_category, events, mismatched,
  ((2 * mismatched * 10000 + events) // (2 * events)) / 100.0 AS mismatch_pct,
  day_ahead, day_behind, mismatched - day_ahead - day_behind AS other
FROM d
"""
