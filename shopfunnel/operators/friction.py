"""Friction between segments: where a target segment advances less often than a baseline.

Everything here reads a funnel result (segment, stage_order, stage, sessions,
step_rate_pct) - a handful of rows per segment - so the tiny frames are
combined with conditional aggregation, one-row cross joins and an
unpartitioned ranking window whose input is bounded by segments x stages.
Rates are compared as exact tenths, so bands and truncations never depend on
binary floating point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import floor_div, int_ratio, round_dec, tenths
from shopfunnel.operators.funnel import overall_conversion
from shopfunnel.schema import STAGE_NAMES

DEFAULT_ORDER_VALUE = 45.0
HIGH_RATIO = 1.5
MEDIUM_RATIO = 1.2


def _priority(ratio):
    return F.when(ratio >= HIGH_RATIO, "HIGH").when(ratio >= MEDIUM_RATIO, "MEDIUM").otherwise("LOW")


def friction_table(
    metrics: DataFrame,
    segment: str = "device_category",
    baseline: str = "desktop",
    targets: Sequence[str] | None = None,
    order_value: float = DEFAULT_ORDER_VALUE,
    stages: Sequence[str] = STAGE_NAMES,
) -> DataFrame:
    """One row per (target segment, transition into stage 2..k) whose target step rate is not 0.

    ``ratio = round(base/target, 2)``, ``gap_pp = round(base - target, 1)`` on the
    rounded step rates (a missing baseline reads 0); ``recoverable_sessions =
    max(floor(target_prev * base_rate / 100) - target_n, 0)`` priced at
    ``order_value``.  Later drop-off is ignored, so early stages are overvalued:
    the estimate is an upper bound per step, not a sum over steps.
    """
    k = len(stages)
    seg = F.col(segment)
    order = F.col("stage_order")
    base = metrics.where(seg == baseline).agg(
        *[F.max(F.when(order == i, tenths("step_rate_pct"))).alias(f"b{i}") for i in range(1, k + 1)]
    )
    tgt_rows = metrics.where(seg != baseline)
    if targets is not None:
        tgt_rows = tgt_rows.where(seg.isin(list(targets)))
    tgt = tgt_rows.groupBy(segment).agg(
        *[F.max(F.when(order == i, tenths("step_rate_pct"))).alias(f"t{i}") for i in range(1, k + 1)],
        *[F.max(F.when(order == i, F.col("sessions"))).alias(f"s{i}") for i in range(1, k + 1)],
    )
    # base is a single global-aggregate row: broadcasting it is bounded by construction
    both = tgt.crossJoin(F.broadcast(base))
    transitions = [
        F.struct(
            F.lit(stages[i - 2]).alias("source_stage"),
            F.lit(stages[i - 1]).alias("destination_stage"),
            F.lit(i).cast("int").alias("stage_order"),
            F.coalesce(F.col(f"b{i}"), F.lit(0)).alias("b"),
            F.coalesce(F.col(f"t{i}"), F.lit(0)).alias("t"),
            F.coalesce(F.col(f"s{i - 1}"), F.lit(0)).cast("long").alias("tp"),
            F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("long").alias("tn"),
        )
        for i in range(2, k + 1)
    ]
    flat = both.select(segment, F.inline(F.array(*transitions))).where(F.col("t") != 0)
    ratio = int_ratio("b", "t", 2, scale=1)
    recoverable = F.greatest(floor_div(F.col("tp") * F.col("b"), 1000) - F.col("tn"), F.lit(0)).cast("long")
    return flat.select(
        segment,
        "source_stage",
        "destination_stage",
        "stage_order",
        (F.col("b") / 10.0).alias("base_rate"),
        (F.col("t") / 10.0).alias("target_rate"),
        ratio.alias("ratio"),
        ((F.col("b") - F.col("t")) / 10.0).alias("gap_pp"),
        _priority(ratio).alias("priority"),
        F.col("tp").alias("target_prev_sessions"),
        F.col("tn").alias("target_sessions"),
        recoverable.alias("recoverable_sessions"),
        (recoverable * F.lit(float(order_value))).alias("revenue_potential_usd"),
    )


def _ranked(table: DataFrame, *tiebreak: str) -> DataFrame:
    # input is bounded by segments x stages, so a single-partition window is fine
    w = Window.orderBy(F.col("revenue_potential_usd").desc(), F.col("stage_order"), *[F.col(c) for c in tiebreak])
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


def friction_gaps(metrics: DataFrame, baseline: str = "desktop", target: str = "mobile") -> DataFrame:
    """Per transition: baseline and target step rates, their ratio and gap, and a priority band."""
    t = friction_table(metrics, "device_category", baseline, [target])
    return t.select("destination_stage", "stage_order", "base_rate", "target_rate", "ratio", "gap_pp", "priority")


def friction_revenue(
    metrics: DataFrame,
    baseline: str = "desktop",
    target: str = "mobile",
    order_value: float = DEFAULT_ORDER_VALUE,
) -> DataFrame:
    """Recoverable target sessions and revenue per transition, ranked by revenue (ties in funnel order)."""
    t = _ranked(friction_table(metrics, "device_category", baseline, [target], order_value))
    return t.select(
        "rank",
        "destination_stage",
        "target_prev_sessions",
        "recoverable_sessions",
        "revenue_potential_usd",
        "priority",
    )


def revenue_label(amount) -> F.Column:
    """``$`` and the amount rounded half-up to whole dollars with comma thousands separators."""
    whole = F.round(F.col(amount).try_cast("decimal(24,6)"), 0)
    return F.concat(F.lit("$"), F.format_number(whole.cast("double"), 0))


def attach_playbook(ranked: DataFrame, playbook: DataFrame, default_stage: str = "*") -> DataFrame:
    """Hypothesis and actions per destination stage from the playbook, falling back to its default row.

    Only playbook rows of funnel stages or the default are used, at most
    ``len(STAGE_NAMES) + 1`` rows given one row per stage, so broadcasting them is bounded.
    """
    wanted = list(STAGE_NAMES) + [default_stage]
    book = playbook.where(F.col("stage").isin(wanted)).select("stage", "hypothesis", "actions")
    specific = F.broadcast(book.where(F.col("stage") != default_stage)).alias("p")
    fallback = F.broadcast(
        book.where(F.col("stage") == default_stage).select(
            F.col("hypothesis").alias("d_hypothesis"), F.col("actions").alias("d_actions")
        )
    )
    joined = ranked.join(specific, ranked["destination_stage"] == F.col("p.stage"), "left").join(fallback, how="left")
    return joined.select(
        "rank",
        F.concat_ws(" -> ", "source_stage", "destination_stage").alias("transition"),
        "destination_stage",
        "priority",
        "recoverable_sessions",
        "revenue_potential_usd",
        revenue_label("revenue_potential_usd").alias("revenue_label"),
        F.coalesce(F.col("p.hypothesis"), F.col("d_hypothesis")).alias("hypothesis"),
        F.coalesce(F.col("p.actions"), F.col("d_actions")).alias("actions"),
    )


def friction_recommendations(
    metrics: DataFrame,
    playbook: DataFrame,
    baseline: str = "desktop",
    target: str = "mobile",
    order_value: float = DEFAULT_ORDER_VALUE,
) -> DataFrame:
    """Ranked frictions with the playbook's hypothesis and actions and a dollar label."""
    ranked = _ranked(friction_table(metrics, "device_category", baseline, [target], order_value))
    return attach_playbook(ranked, playbook)


def friction_insights(
    metrics: DataFrame,
    playbook: DataFrame,
    baseline: str = "desktop",
    target: str = "mobile",
    order_value: float = DEFAULT_ORDER_VALUE,
) -> DataFrame:
    """Exactly one insight record summarising the top friction and the per-segment conversion."""
    table = _ranked(friction_table(metrics, "device_category", baseline, [target], order_value))
    frictions = table.select(
        "rank",
        "destination_stage",
        "target_prev_sessions",
        "recoverable_sessions",
        "revenue_potential_usd",
        "priority",
        "source_stage",
        "target_rate",
    )
    recs = attach_playbook(frictions, playbook)
    top = frictions.agg(
        F.min(F.struct("rank", "destination_stage", "source_stage", "target_rate")).alias("top"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "rank",
                    "destination_stage",
                    "target_prev_sessions",
                    "recoverable_sessions",
                    "revenue_potential_usd",
                    "priority",
                )
            )
        ).alias("frictions"),
    )
    rec_list = recs.agg(F.sort_array(F.collect_list(F.struct(*recs.columns))).alias("recommendations"))
    conv = metrics.where(F.col("stage_order") == len(STAGE_NAMES)).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("device_category"),
                    F.format_string("%.1f%%", F.col("cumulative_rate_pct")),
                )
            )
        ).alias("conversion")
    )
    ratio = (
        overall_conversion(metrics, "device_category", baseline, target)
        .where(F.col("device_category") == f"{baseline}_vs_{target}")
        .agg(F.max("conversion_pct").alias("overall_ratio"))
    )
    abandonment = F.when(
        F.col("top").isNull(), F.lit(100.0)
    ).otherwise(round_dec(F.lit(100).cast("decimal(10,1)") - F.col("top.target_rate").cast("decimal(10,1)"), 1))
    out = top.crossJoin(rec_list).crossJoin(conv).crossJoin(ratio)
    out = out.select(
        F.col("top.destination_stage").alias("top_stage"),
        abandonment.alias("abandonment_pct"),
        "conversion",
        "overall_ratio",
        F.col("top.source_stage").alias("_src"),
        "frictions",
        "recommendations",
    )
    headline = F.format_string(
        "%s%% of %s sessions drop at %s; %s converts %sx better than %s overall",
        F.format_number("abandonment_pct", 1),
        F.lit(target),
        F.coalesce(F.concat_ws(" -> ", "_src", "top_stage"), F.lit("")),
        F.lit(baseline),
        F.col("overall_ratio").cast("string"),
        F.lit(target),
    )
    return out.select(
        "top_stage",
        "abandonment_pct",
        "conversion",
        "overall_ratio",
        headline.alias("headline"),
        "frictions",
        "recommendations",
    )


def segment_friction_ranking(
    channel_metrics: DataFrame,
    baseline: str = "Organic Search",
    order_value: float = DEFAULT_ORDER_VALUE,
) -> DataFrame:
    """Every channel's steps that trail a baseline channel, ranked by recoverable revenue."""
    t = _ranked(friction_table(channel_metrics, "traffic_source", baseline, None, order_value), "traffic_source")
    return t.select(
        "rank",
        "traffic_source",
        "destination_stage",
        "base_rate",
        "target_rate",
        "ratio",
        "priority",
        "recoverable_sessions",
        "revenue_potential_usd",
    )
