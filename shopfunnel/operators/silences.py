"""When an event's tag fired nothing on a device although visitors were active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.operators.events import MS_PER_DAY, date_range_filter, utc_instant
from shopfunnel.schema import STAGE_NAMES

DEVICES = ("desktop", "mobile", "tablet")
MINUTE_MS = 60_000
# Each row is compared with every event's firings, so a task's memory is several times its rows.
ROWS_A_TASK = 125_000
# Rows in one span of time, on average: enough for many firings of most events, and few beside those of a task.
ROWS_A_SPAN = 5_000


def _span_ms(start, end, rows: int) -> int:
    """Length of the spans that the period is cut into, so that more rows make shorter spans; a minute at least."""
    days = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    return max(MINUTE_MS, days * MS_PER_DAY * ROWS_A_SPAN // max(rows, ROWS_A_SPAN))


def _active_sessions(rows: DataFrame, tasks: int) -> DataFrame:
    """The sessions active in each silence, once for each span of time, and whether the silence reaches beyond the span.

    ``since`` is the firing before the silence, null before the first.  The search runs within single
    spans, dealt over ``tasks`` tasks.  Each span begins with the last firings of earlier spans.
    """
    fired = {s: F.when(F.col("event_name") == s, F.col("timestamp_ms")) for s in STAGE_NAMES}
    spans = rows.groupBy("device_category", "span").agg(*[F.max(fired[s]).alias(s) for s in STAGE_NAMES])
    earlier = Window.partitionBy("device_category").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("device_category", "span", *[F.max(s).over(earlier).alias(s) for s in STAGE_NAMES])
    firings = F.array(*[F.struct(F.lit(s).alias("event_name"), F.col(s).alias("timestamp_ms")) for s in STAGE_NAMES])
    first = spans.select("device_category", "span", F.inline(firings)).where("timestamp_ms IS NOT NULL")
    dealt = rows.unionByName(first, allowMissingColumns=True).repartition(tasks, "device_category", "span")

    of_session = Window.partitionBy("device_category", "span", "session_id").orderBy("timestamp_ms")
    so_far = Window.partitionBy("device_category", "span").orderBy("timestamp_ms")  # rows of one time see each other
    whole = so_far.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = dealt.withColumn("seen", F.lag("timestamp_ms").over(of_session)).select(
        "device_category", "span", "session_id", "timestamp_ms", "seen",
        *[F.max(fired[s]).over(so_far).alias(s) for s in STAGE_NAMES],
        *[F.max(fired[s]).over(whole).alias(f"last_{s}") for s in STAGE_NAMES],
    )
    silences = F.array(*[F.struct(F.lit(s).alias("event_name"), F.col(s).alias("since"), F.col(f"last_{s}").alias("last")) for s in STAGE_NAMES])
    # a session has one row in a silence, its first there: the row that it had before lies no later than the firing
    inside = found.select("device_category", "span", "session_id", "timestamp_ms", "seen", F.inline(silences)).where(
        "session_id IS NOT NULL AND NOT since <=> timestamp_ms AND (seen IS NULL OR seen <= since)"
    )
    return inside.select("event_name", "device_category", "span", "since", "session_id", F.expr("since IS NULL OR since < span OR since = last").alias("reaches"))


def silent_tags(events: DataFrame, start, end) -> DataFrame:
    """For each funnel event and device the silence with the most active sessions, ties to the earliest.

    A silence lies between two successive firings, before the first or after the last one; a
    session is active in it with any event of the device strictly inside.  An event that
    never fired has been silent for the whole period.
    """
    rows = events.where(date_range_filter(start, end) & F.col("device_category").isin(*DEVICES))
    number = events.count()
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-number // ROWS_A_TASK))
    span = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(_span_ms(start, end, number)))
    active = _active_sessions(rows.select("device_category", "session_id", "timestamp_ms", "event_name", span.alias("span")), tasks)
    key = ["event_name", "device_category"]
    # A silence within one span has all its sessions there, so they are counted before any row leaves its task, and of
    # silences with equally many only the earliest goes on.  Sessions of a silence that reaches beyond its span may
    # return in another one, so each goes on.
    apart = F.when(F.col("reaches"), F.col("session_id")).alias("session_id")
    within = active.groupBy(*key, "span", "since", apart).agg(F.count("*").alias("sessions"))
    beyond = F.when(F.col("session_id").isNotNull(), F.col("since")).alias("beyond")
    earliest = within.groupBy(*key, "sessions", "session_id", beyond).agg(F.min("since").alias("since"))
    counted = earliest.groupBy(*key, "since").agg(F.sum("sessions").alias("sessions"))
    longest = counted.groupBy(*key).agg(F.min(F.struct((-F.col("sessions")).alias("fewest"), "since")).alias("silence"))

    names = F.explode(F.array(*map(F.lit, STAGE_NAMES))).alias("event_name")
    every = events.sparkSession.range(1).select(names).select("event_name", F.explode(F.array(*map(F.lit, DEVICES))).alias("device_category"))
    # one row per funnel event and device
    found = F.broadcast(every.join(longest, key, "left").select(*key, "silence.since", F.coalesce(-F.col("silence.fewest"), F.lit(0)).alias("silent_sessions")))
    firings = rows.where(F.col("event_name").isin(*STAGE_NAMES)).select(*key, "timestamp_ms").distinct()
    ends = firings.join(found, key).groupBy(*key).agg(
        F.count("*").alias("firings"),
        F.min(F.when(F.col("since").isNull() | (F.col("timestamp_ms") > F.col("since")), F.col("timestamp_ms"))).alias("until"),
    )
    return found.join(ends, key, "left").select(
        *key,
        F.coalesce("firings", F.lit(0)).alias("firings"),
        utc_instant("since").alias("silent_from"),
        utc_instant("until").alias("silent_until"),
        "silent_sessions",
    )


# DuckDB statement over a view ``shop_events``, used by the tests as a reference.
SILENT_TAGS_SQL = """
WITH e AS (SELECT * FROM shop_events WHERE timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000),
k AS (
  SELECT * FROM (SELECT unnest(['session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name)
  CROSS JOIN (SELECT unnest(['desktop', 'mobile', 'tablet']) AS device_category)),
f AS (SELECT DISTINCT event_name, device_category, timestamp_ms AS ts FROM e JOIN k USING (event_name, device_category)),
g AS (
  SELECT event_name, device_category, ts AS a, lead(ts) OVER (PARTITION BY event_name, device_category ORDER BY ts) AS b FROM f
  UNION ALL SELECT event_name, device_category, NULL, min(ts) FROM k LEFT JOIN f USING (event_name, device_category) GROUP BY 1, 2),
c AS (
  SELECT g.event_name, g.device_category, a, b, count(DISTINCT session_id) AS n
  FROM g LEFT JOIN e ON e.device_category = g.device_category AND timestamp_ms > coalesce(a, 0) AND timestamp_ms < coalesce(b, 9000000000000)
  GROUP BY ALL)
SELECT event_name, device_category, (SELECT count(*) FROM f WHERE f.event_name = c.event_name AND f.device_category = c.device_category) AS firings,
  make_timestamp(a * 1000), make_timestamp(b * 1000), n
FROM c QUALIFY row_number() OVER (PARTITION BY event_name, device_category ORDER BY n DESC, a NULLS FIRST) = 1
"""
