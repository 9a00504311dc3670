"""Open, unordered conversion funnels.

A unit (session or user) counts at a stage when it has that event in the
segment, whatever came before; a unit seen in two segments counts in both.
Counting is two hash aggregations: per (segment, unit) a 0/1 flag per stage,
then per segment the sum of the flags.  Both run map-side partial
aggregation, so a hot unit (a crawler cookie) or a hot segment never lands
whole in one task, and no ``count(distinct)`` expands the input per stage.

Rates are then computed on the few segment rows: one wide row per segment is
turned into five stage rows with ``inline``, with no window and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import int_ratio, tenths
from shopfunnel.functions.stages import stage_order
from shopfunnel.schema import STAGE_NAMES

def funnel_sql(segment: str = "device_category", unit: str = "session_id", count_name: str = "sessions") -> str:
    """DuckDB statement of the open funnel over a view ``shop_events``, with exact half-up rates."""
    return f"""
WITH stages(stage_order, stage) AS (
  VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'),
         (4, 'begin_checkout'), (5, 'purchase')),
segs AS (
  SELECT DISTINCT {segment} FROM shop_events WHERE {unit} IS NOT NULL AND {segment} IS NOT NULL),
reach AS (
  SELECT {segment}, event_name, count(DISTINCT {unit}) AS n
  FROM shop_events WHERE {unit} IS NOT NULL AND {segment} IS NOT NULL GROUP BY ALL),
base AS (
  SELECT s.{segment}, st.stage_order::INT AS stage_order, st.stage, coalesce(r.n, 0)::BIGINT AS n
  FROM segs s CROSS JOIN stages st
  LEFT JOIN reach r ON r.{segment} = s.{segment} AND r.event_name = st.stage),
w AS (
  SELECT *,
    coalesce(lag(n) OVER (PARTITION BY {segment} ORDER BY stage_order), n) AS prev,
    first_value(n) OVER (PARTITION BY {segment} ORDER BY stage_order) AS start
  FROM base)
SELECT {segment}, stage_order, stage, n AS {count_name},
  CASE WHEN prev = 0 THEN 100.0 ELSE ((2 * n * 1000 + prev) // (2 * prev)) / 10.0 END AS step_rate_pct,
  ((2 * n * 1000 + greatest(start, 1)) // (2 * greatest(start, 1))) / 10.0 AS cumulative_rate_pct,
  greatest(prev - n, 0)::BIGINT AS drop_off
FROM w
"""


# DuckDB forms of the funnels, used by the tests as references.
FUNNEL_METRICS_SQL = funnel_sql()
USER_FUNNEL_SQL = funnel_sql(unit="user_pseudo_id", count_name="users")
FUNNEL_BY_CHANNEL_SQL = funnel_sql(segment="traffic_source")
FUNNEL_STAGE_SESSIONS_SQL = f"SELECT device_category, stage_order, stage, sessions FROM ({FUNNEL_METRICS_SQL})"

OVERALL_CONVERSION_SQL = f"""
WITH m AS ({FUNNEL_METRICS_SQL}),
last AS (SELECT device_category, cumulative_rate_pct FROM m WHERE stage_order = 5),
pair AS (
  SELECT max(CASE WHEN device_category = 'desktop' THEN round(cumulative_rate_pct * 10) END)::BIGINT AS b,
         max(CASE WHEN device_category = 'mobile' THEN round(cumulative_rate_pct * 10) END)::BIGINT AS t FROM last)
SELECT device_category, cumulative_rate_pct AS conversion_pct FROM last
UNION ALL
SELECT 'desktop_vs_mobile', CASE WHEN b IS NULL OR t IS NULL OR t = 0 THEN 0.0
  ELSE ((2 * b * 10 + t) // (2 * t)) / 10.0 END FROM pair
"""

LARGEST_DROP_OFF_SQL = f"""
SELECT device_category, stage_order, stage, drop_off FROM (
  SELECT *, row_number() OVER (PARTITION BY device_category ORDER BY drop_off DESC, stage_order) AS rn
  FROM ({FUNNEL_METRICS_SQL})) WHERE rn = 1
"""

DAILY_FUNNEL_TREND_SQL = funnel_sql(segment="event_date").replace(
    "FROM shop_events",
    "FROM (SELECT * REPLACE (make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS event_date) "
    "FROM shop_events WHERE timestamp_ms IS NOT NULL)",
)

FUNNEL_EVENT_SUMMARY_SQL = """
WITH stages(stage_order, stage) AS (
  VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'),
         (4, 'begin_checkout'), (5, 'purchase')),
c AS (
  SELECT st.stage_order, st.stage,
         (SELECT count(*) FROM shop_events e WHERE e.event_name = st.stage) AS events
  FROM stages st),
w AS (
  SELECT *, coalesce(lag(events) OVER (ORDER BY stage_order), events) AS prev,
         first_value(events) OVER (ORDER BY stage_order) AS start FROM c)
SELECT stage_order::INT AS stage_order, stage, events::BIGINT AS events,
  CASE WHEN prev = 0 THEN 100.0 ELSE ((2 * events * 1000 + prev) // (2 * prev)) / 10.0 END AS step_rate_pct,
  ((2 * events * 1000 + greatest(start, 1)) // (2 * greatest(start, 1))) / 10.0 AS cumulative_rate_pct
FROM w
"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_reach(
    events: DataFrame,
    segment: Column | str,
    unit: Column | str,
    segment_name: str,
    stages: Sequence[str] = STAGE_NAMES,
) -> DataFrame:
    """Wide counts: one row per segment with ``n1..nk``, distinct units reaching each stage.

    Segments are the distinct non-null segment values of rows with a non-null
    unit, whatever their events, so a segment without funnel events reports zeros.
    """
    seg = _col(segment)
    u = _col(unit)
    name = F.col("event_name")
    per_unit = (
        events.where(u.isNotNull() & seg.isNotNull())
        .groupBy(seg.alias(segment_name), u.alias("_unit"))
        .agg(*[F.max(F.when(name == s, 1).otherwise(0)).alias(f"n{i}") for i, s in enumerate(stages, 1)])
    )
    return per_unit.groupBy(segment_name).agg(
        *[F.sum(f"n{i}").cast("long").alias(f"n{i}") for i in range(1, len(stages) + 1)]
    )


def funnel_rows(
    wide: DataFrame,
    segment_names: Sequence[str],
    count_name: str,
    stages: Sequence[str] = STAGE_NAMES,
    drop_off: bool = True,
    keep_prev: bool = False,
) -> DataFrame:
    """Turn wide ``n1..nk`` counts into one row per stage with step and cumulative rates.

    ``step = round(100*n/prev, 1)`` and 100.0 when ``prev`` is 0 (stage 1 is
    its own prev); ``cumulative = round(100*n/start, 1)`` with ``start`` taken
    as 1 when 0; ``drop_off = max(prev - n, 0)`` on the destination stage.
    """
    k = len(stages)
    start = F.col("n1")
    start_or_one = F.when(start == 0, F.lit(1)).otherwise(start)
    rows = []
    for i, s in enumerate(stages, 1):
        n = F.col(f"n{i}")
        prev = F.col(f"n{i - 1}") if i > 1 else n
        fields = [
            F.lit(i).cast("int").alias("stage_order"),
            F.lit(s).alias("stage"),
            n.cast("long").alias(count_name),
            F.when(prev == 0, F.lit(100.0)).otherwise(int_ratio(n, prev, 1)).alias("step_rate_pct"),
            int_ratio(n, start_or_one, 1).alias("cumulative_rate_pct"),
        ]
        if drop_off:
            fields.append(F.greatest(prev - n, F.lit(0)).cast("long").alias("drop_off"))
        if keep_prev:
            fields.append(prev.cast("long").alias("prev_count"))
        rows.append(F.struct(*fields))
    assert len(rows) == k
    return wide.select(*segment_names, F.inline(F.array(*rows)))


def funnel_stage_sessions(events: DataFrame, segment: str = "device_category") -> DataFrame:
    """Distinct sessions per segment and stage, five rows per segment, zeros included."""
    wide = stage_reach(events, segment, "session_id", segment)
    rows = [
        F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(s).alias("stage"), F.col(f"n{i}").alias("sessions"))
        for i, s in enumerate(STAGE_NAMES, 1)
    ]
    return wide.select(segment, F.inline(F.array(*rows)))


def funnel_metrics(events: DataFrame, segment: str = "device_category") -> DataFrame:
    """The flagship funnel: sessions per segment and stage with step and cumulative rates and drop-off."""
    return funnel_rows(stage_reach(events, segment, "session_id", segment), [segment], "sessions")


def user_funnel(events: DataFrame, segment: str = "device_category") -> DataFrame:
    """The funnel counted in distinct users instead of sessions."""
    return funnel_rows(stage_reach(events, segment, "user_pseudo_id", segment), [segment], "users")


def funnel_by_channel(events: DataFrame) -> DataFrame:
    """The session funnel segmented by traffic channel."""
    return funnel_metrics(events, "traffic_source")


def daily_funnel_trend(events: DataFrame) -> DataFrame:
    """The session funnel per UTC day of the event time."""
    from shopfunnel.operators.events import utc_date

    dated = events.where(F.col("timestamp_ms").isNotNull()).withColumn("event_date", utc_date())
    return funnel_rows(stage_reach(dated, "event_date", "session_id", "event_date"), ["event_date"], "sessions")


def funnel_event_summary(events: DataFrame) -> DataFrame:
    """Unsegmented funnel of event counts (repeats included) with step and cumulative rates."""
    name = F.col("event_name")
    wide = events.agg(*[F.count_if(name == s).alias(f"n{i}") for i, s in enumerate(STAGE_NAMES, 1)])
    return funnel_rows(wide, [], "events", drop_off=False)


def overall_conversion(
    metrics: DataFrame,
    segment: str = "device_category",
    baseline: str = "desktop",
    target: str = "mobile",
) -> DataFrame:
    """Final-stage cumulative rate per segment, plus one ``<baseline>_vs_<target>`` ratio row.

    The ratio divides the rounded rates, rounds to one place, and is 0 when
    the target rate is 0 or either segment is absent.
    """
    last = metrics.where(F.col("stage_order") == len(STAGE_NAMES)).select(
        F.col(segment).alias(segment), F.col("cumulative_rate_pct").alias("conversion_pct")
    )
    pair = last.agg(
        F.max(F.when(F.col(segment) == baseline, tenths("conversion_pct"))).alias("b"),
        F.max(F.when(F.col(segment) == target, tenths("conversion_pct"))).alias("t"),
    ).select(
        F.lit(f"{baseline}_vs_{target}").alias(segment),
        F.when(F.col("b").isNull() | F.col("t").isNull() | (F.col("t") == 0), F.lit(0.0))
        .otherwise(int_ratio("b", "t", 1, scale=1))
        .alias("conversion_pct"),
    )
    return last.unionByName(pair)


def largest_drop_off(metrics: DataFrame, segment: str = "device_category") -> DataFrame:
    """Per segment, the stage losing the most units; ties go to the earliest stage."""
    best = metrics.groupBy(segment).agg(
        F.min(F.struct((-F.col("drop_off")).alias("neg"), "stage_order", "stage", "drop_off")).alias("b")
    )
    return best.select(segment, "b.stage_order", "b.stage", "b.drop_off")


def report_stage_reach(funnel_events: DataFrame) -> DataFrame:
    """Wide per-device counts from the funnel report: users summed over channels."""
    name = F.col("eventName")
    return (
        funnel_events.where(F.col("deviceCategory").isNotNull())
        .groupBy(F.col("deviceCategory").alias("device_category"))
        .agg(
            *[
                F.coalesce(F.sum(F.when(name == s, F.col("totalUsers"))), F.lit(0)).cast("long").alias(f"n{i}")
                for i, s in enumerate(STAGE_NAMES, 1)
            ]
        )
    )


def funnel_from_report(funnel_events: DataFrame) -> DataFrame:
    """The device funnel from the loaded funnel report (it counts users though labelled sessions)."""
    return funnel_rows(report_stage_reach(funnel_events), ["device_category"], "sessions")


def funnel_compare(event_sessions: DataFrame, report_funnel: DataFrame) -> DataFrame:
    """Event-built against report-built funnel per (device, stage), full outer match."""
    left = event_sessions.select("device_category", "stage", F.col("sessions").alias("event_sessions"))
    right = report_funnel.select("device_category", "stage", F.col("sessions").alias("report_users"))
    both = left.join(right, ["device_category", "stage"], "full_outer")
    return both.select(
        "device_category",
        "stage",
        stage_order("stage").alias("stage_order"),
        F.col("event_sessions").cast("long").alias("event_sessions"),
        F.col("report_users").cast("long").alias("report_users"),
        (F.col("report_users") - F.col("event_sessions")).cast("long").alias("difference"),
    )


def funnel_sample_compare(collector: DataFrame, tagged: DataFrame, segment: str = "device_category") -> DataFrame:
    """The shopping funnel of two traffic samples side by side, per segment and stage, full outer match.

    ``collector`` and ``tagged`` are event frames (the collector's events and
    the flat events of the tag pushes).  The browser tag pushes no
    ``session_start``, so both funnels start at ``view_item``: ``*_of_view_pct``
    is the stage's sessions per 100 viewing sessions of the same sample, and
    ``gap_pts`` the tag sample's rate minus the collector's.  The two funnels
    are a few rows per segment, so the join after them is small.
    """
    stages = STAGE_NAMES[1:]

    def side(events: DataFrame, name: str) -> DataFrame:
        wide = stage_reach(events, segment, "session_id", segment, stages)
        return funnel_rows(wide, [segment], "sessions", stages, drop_off=False).select(
            segment,
            "stage",
            F.col("sessions").alias(f"{name}_sessions"),
            F.col("cumulative_rate_pct").alias(f"{name}_of_view_pct"),
        )

    both = side(collector, "collector").join(side(tagged, "tag"), [segment, "stage"], "full_outer")
    return both.select(
        segment,
        stage_order("stage").alias("stage_order"),
        "stage",
        F.coalesce("collector_sessions", F.lit(0)).cast("long").alias("collector_sessions"),
        F.coalesce("tag_sessions", F.lit(0)).cast("long").alias("tag_sessions"),
        "collector_of_view_pct",
        "tag_of_view_pct",
        ((tenths("tag_of_view_pct") - tenths("collector_of_view_pct")) / 10.0).alias("gap_pts"),
    )
