"""How sessions move from stage to stage: the time each step takes, and whether a change to the shop moved them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.operators.events import date_range_filter, utc_date
from shopfunnel.schema import STAGE_NAMES
from shopfunnel.sources.tables import materialize

#: Milliseconds in one bin of step times; a 90-day period has about as many bins as a bin has values.
STEP_BIN_MS = 1 << 16
STEPS = tuple(zip(STAGE_NAMES[:-1], STAGE_NAMES[1:], strict=True))
#: Standard errors on either side of a 95 % interval.
INTERVAL = 1.96


def staged_sessions(events: DataFrame, start, end) -> DataFrame:
    """One row per non-null session of the period: device and time of its earliest row, and its earliest time at each stage.

    The device is the one that ``session_facts`` gives.
    """
    timed = events.where(date_range_filter(start, end) & F.col("session_id").isNotNull())
    first = F.struct("timestamp_ms", F.isnull("device_category").alias("unknown"), "device_category")
    reached = [F.min(F.when(F.col("event_name") == s, F.col("timestamp_ms"))).alias(s) for s in STAGE_NAMES]
    return timed.groupBy("session_id").agg(F.min(first).alias("first"), *reached).select("first.device_category", "first.timestamp_ms", *STAGE_NAMES)


def funnel_step_times(events: DataFrame, start, end) -> DataFrame:
    """Median and 90th percentile of the seconds from each stage to the next, by device.

    Both are step times that occurred, not interpolated.  Sessions that reached the later
    stage first are counted apart.  Ranks are found in two passes, over bins and then within
    the bins that hold them, so no task sorts all the step times of a device.
    """
    steps = F.array(*[F.struct(F.lit(to).alias("destination_stage"), (F.col(to) - F.col(source)).alias("ms")) for source, to in STEPS])
    times = staged_sessions(events, start, end).select("device_category", F.inline(steps))
    ms = F.when(F.col("ms") < 0, F.lit(-1)).otherwise(F.col("ms")).alias("ms")
    times = materialize(times.groupBy("device_category", "destination_stage", ms).agg(F.count("*").alias("n")), "step_times")

    group = ["device_category", "destination_stage"]
    in_order = times.where("ms >= 0").withColumn("bin", F.floor(F.col("ms") / STEP_BIN_MS))
    bins = in_order.groupBy(*group, "bin").agg(F.sum("n").alias("n"))
    bins = bins.select(
        *group,
        "bin",
        (F.sum("n").over(Window.partitionBy(*group).orderBy("bin")) - F.col("n")).alias("before"),
        "n",
        F.sum("n").over(Window.partitionBy(*group)).alias("total"),
    )
    holds = [(F.col("before") * 10 < F.col("total") * tenths) & ((F.col("before") + F.col("n")) * 10 >= F.col("total") * tenths) for tenths in (5, 9)]
    same = F.col("t.device_category").eqNullSafe(F.col("b.device_category")) & (F.col("t.destination_stage") == F.col("b.destination_stage")) & (F.col("t.bin") == F.col("b.bin"))
    inside = Window.partitionBy("t.device_category", "t.destination_stage", "t.bin").orderBy("ms")
    ranked = in_order.alias("t").join(bins.where(holds[0] | holds[1]).alias("b"), same).select(
        "t.device_category", "t.destination_stage", "ms", "total", (F.col("before") + F.sum("t.n").over(inside)).alias("rank")
    )
    found = ranked.groupBy(*group).agg(*[
        (F.min(F.when(F.col("rank") * 10 >= F.col("total") * tenths, F.col("ms"))) / 1000).alias(name) for name, tenths in (("median_s", 5), ("p90_s", 9))
    ])
    counts = times.groupBy(*group).agg(
        F.coalesce(F.sum(F.when(F.col("ms") >= 0, F.col("n"))), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("ms") < 0, F.col("n"))), F.lit(0)).alias("out_of_order"),
    )
    same = F.col("c.device_category").eqNullSafe(F.col("f.device_category")) & (F.col("c.destination_stage") == F.col("f.destination_stage"))
    return counts.alias("c").join(found.alias("f"), same, "left").select("c.device_category", "c.destination_stage", "sessions", "out_of_order", "median_s", "p90_s")


def change_impact(events: DataFrame, start, end, changed_on: dt.date | str, device: str = "mobile", control: str = "desktop") -> DataFrame:
    """How much more each step rate of ``device`` moved than that of ``control`` from the day of a change on, with a 95 % interval.

    The control group takes out what moved both, such as a season or a sale.  Sessions count
    as after the change by the date on which they began.  Rates without sessions are null, and
    so is what depends on them.
    """
    after = utc_date() >= F.lit(str(changed_on)).cast("date")
    cells = {f"{role}_{when}": (F.col("device_category") == name) & own for role, name in (("mobile", device), ("desktop", control)) for when, own in (("before", ~after), ("after", after))}
    steps = [(to, source, to) for source, to in STEPS] + [("overall", STAGE_NAMES[0], STAGE_NAMES[-1])]
    counts = [
        F.struct(F.lit(name).alias("destination_stage"), *[
            F.struct(F.count_if(own & F.col(source).isNotNull()).alias("n"), F.count_if(own & F.col(source).isNotNull() & F.col(to).isNotNull()).alias("k")).alias(cell)
            for cell, own in cells.items()
        ])
        for name, source, to in steps
    ]
    rates = staged_sessions(events, start, end).agg(F.array(*counts).alias("steps")).select(F.inline("steps"))
    rates = rates.select("destination_stage", *[F.struct(F.try_divide(f"{c}.k", f"{c}.n").alias("r"), f"{c}.n").alias(c) for c in cells])
    percent = {c: 100 * F.col(f"{c}.r") for c in cells}
    effect = (percent["mobile_after"] - percent["mobile_before"]) - (percent["desktop_after"] - percent["desktop_before"])
    variance = sum((F.try_divide(F.col(f"{c}.r") * (1 - F.col(f"{c}.r")), F.col(f"{c}.n")) for c in cells), F.lit(0.0))
    margin = 100 * INTERVAL * F.sqrt(variance)
    return rates.select(
        "destination_stage",
        *[percent[c].alias(f"{c}_pct") for c in cells],
        effect.alias("effect_pp"),
        (effect - margin).alias("low_pp"),
        (effect + margin).alias("high_pp"),
        (F.abs(effect) > margin).alias("significant"),
    )


# DuckDB statements over a view ``shop_events``, used by the tests as references.
_STAGED_SQL = """
SELECT session_id, arg_min(coalesce(device_category, chr(1114111)), (timestamp_ms, coalesce(device_category, chr(1114111)))) AS device, min(timestamp_ms) AS began,
  min(timestamp_ms) FILTER (WHERE event_name = 'session_start') AS s1, min(timestamp_ms) FILTER (WHERE event_name = 'view_item') AS s2,
  min(timestamp_ms) FILTER (WHERE event_name = 'add_to_cart') AS s3, min(timestamp_ms) FILTER (WHERE event_name = 'begin_checkout') AS s4,
  min(timestamp_ms) FILTER (WHERE event_name = 'purchase') AS s5
FROM shop_events WHERE session_id IS NOT NULL AND timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000 GROUP BY 1
"""

FUNNEL_STEP_TIMES_SQL = f"""
WITH s AS ({_STAGED_SQL}),
t AS (
  SELECT device, 'view_item' AS stage, s2 - s1 AS ms FROM s UNION ALL SELECT device, 'add_to_cart', s3 - s2 FROM s
  UNION ALL SELECT device, 'begin_checkout', s4 - s3 FROM s UNION ALL SELECT device, 'purchase', s5 - s4 FROM s)
SELECT nullif(device, chr(1114111)) AS device_category, stage AS destination_stage, count(*) FILTER (WHERE ms >= 0) AS sessions,
  count(*) FILTER (WHERE ms < 0) AS out_of_order, quantile_disc(ms, 0.5) FILTER (WHERE ms >= 0) / 1000 AS median_s,
  quantile_disc(ms, 0.9) FILTER (WHERE ms >= 0) / 1000 AS p90_s
FROM t GROUP BY device, stage
"""

CHANGE_IMPACT_SQL = f"""
WITH s AS (SELECT *, began >= epoch_ms(DATE '2024-04-15') AS late FROM ({_STAGED_SQL})),
t AS (
  SELECT 'view_item' AS stage, device, late, s1 AS a, s2 AS b FROM s UNION ALL SELECT 'add_to_cart', device, late, s2, s3 FROM s
  UNION ALL SELECT 'begin_checkout', device, late, s3, s4 FROM s UNION ALL SELECT 'purchase', device, late, s4, s5 FROM s
  UNION ALL SELECT 'overall', device, late, s1, s5 FROM s),
r AS (SELECT stage, device, late, count(*) AS n, count(b) / count(*) AS r FROM t WHERE a IS NOT NULL GROUP BY ALL),
w AS (
  SELECT n.stage, any_value(r) FILTER (WHERE device = 'mobile' AND NOT late) AS mb, any_value(r) FILTER (WHERE device = 'mobile' AND late) AS ma,
    any_value(r) FILTER (WHERE device = 'desktop' AND NOT late) AS db, any_value(r) FILTER (WHERE device = 'desktop' AND late) AS da,
    196 * sqrt(sum(r * (1 - r) / n) FILTER (WHERE device IN ('mobile', 'desktop'))) AS margin
  FROM (SELECT DISTINCT stage FROM t) n LEFT JOIN r USING (stage) GROUP BY 1)
SELECT stage, 100 * mb, 100 * ma, 100 * db, 100 * da, 100 * (ma - mb - da + db) AS effect, effect - margin, effect + margin, abs(effect) > margin FROM w
"""
