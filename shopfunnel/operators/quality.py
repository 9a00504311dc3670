"""Data-quality checks over the event table.

Each check yields a violation count and passes at zero.  The default suite has
11 column checks and 6 cross-event checks; the extended checks (required
parameters, contract values and types, timed precedence, single session
start, load counts, zero-revenue days) are opt-in.

Execution plan of the default suite: one scan of the events feeding one hash
aggregation keyed by ``session_id`` (map-side partial aggregation, so the
null-session group or a crawler's sessions never sit whole in one task), which
carries the column-check counts along with the per-session flags; plus one
aggregation by ``transaction_id`` over purchases.  Event order is decided from
per-position minimum and maximum times, a pure aggregate, instead of a
per-session sorted window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, clean_double
from shopfunnel.functions.stages import stage_position
from shopfunnel.schema import KNOWN_DEVICES, STAGE_NAMES



def _scope(event: str | None) -> Column:
    return F.lit(True) if event is None else (F.col("event_name") == event)


# Column checks: (check, scope event or None for all rows, violation predicate, critical, detail).
def _column_rules() -> list[tuple[str, str | None, Column, bool, str]]:
    return [
        ("qa_event_name", None, ~F.col("event_name").isin(list(STAGE_NAMES)), False, "event_name outside the funnel events"),
        ("qa_session_id", None, F.col("session_id").isNull(), True, "session_id is null"),
        ("qa_user_id", None, F.col("user_pseudo_id").isNull(), True, "user_pseudo_id is null"),
        ("qa_timestamp", None, F.col("timestamp_ms").isNull(), True, "timestamp_ms is null"),
        ("qa_device", None, ~F.col("device_category").isin(list(KNOWN_DEVICES)), False, "device outside desktop, mobile, tablet"),
        ("qa_price", "view_item", clean_double("price") < 0.01, False, "price below 0.01"),
        ("qa_currency", "view_item", F.col("currency") != "USD", False, "currency is not USD"),
        ("qa_quantity", "add_to_cart", F.col("quantity") < 1, False, "quantity below 1"),
        ("qa_cart_value", "begin_checkout", clean_double("cart_value") < 0.01, False, "cart_value below 0.01"),
        ("qa_revenue", "purchase", clean_double("revenue") < 0.01, True, "revenue below 0.01"),
        ("qa_transaction_id", "purchase", F.col("transaction_id").isNull(), True, "transaction_id is null"),
    ]


CROSS_EVENT_CHECKS: tuple[tuple[str, bool, str], ...] = (
    ("qa_unique_transactions", True, "transaction ids used by more than one purchase"),
    ("qa_event_order", False, "sessions whose funnel steps go backwards in time"),
    ("qa_purchase_has_checkout", False, "sessions with a purchase and no checkout"),
    ("qa_checkout_has_cart", False, "sessions with a checkout and no add_to_cart"),
    ("qa_revenue_identity", True, "purchases where revenue != cart_value + shipping + tax"),
    ("qa_stage_coverage", False, "funnel events absent from the data"),
)

COLUMN_CHECKS: tuple[str, ...] = (
    "qa_event_name",
    "qa_session_id",
    "qa_user_id",
    "qa_timestamp",
    "qa_device",
    "qa_price",
    "qa_currency",
    "qa_quantity",
    "qa_cart_value",
    "qa_revenue",
    "qa_transaction_id",
)
SUITE_ORDER: tuple[str, ...] = COLUMN_CHECKS + tuple(c[0] for c in CROSS_EVENT_CHECKS)


def revenue_identity_violation() -> Column:
    """Purchase whose revenue differs from cart + shipping + tax at 2 places (null or NaN as 0).

    An amount too large for money breaks the identity, instead of stopping the check.
    """
    amounts = ("revenue", "cart_value", "shipping", "tax")
    revenue, cart, shipping, tax = (F.coalesce(clean_double(c).try_cast(MONEY), F.lit(0).cast(MONEY)) for c in amounts)
    too_large = F.greatest(*[F.coalesce(F.abs(clean_double(c)), F.lit(0.0)) for c in amounts]) >= 1e22
    return (F.col("event_name") == "purchase") & (too_large | (F.round(revenue, 2) != F.round(cart + shipping + tax, 2)))


def _positions() -> range:
    return range(-1, len(STAGE_NAMES))


def session_flags(events: DataFrame) -> DataFrame:
    """One row per ``session_id`` (nulls form one group) with the flags the cross-event checks need."""
    return session_flags_with(events, [])


def order_violation() -> Column:
    """A session goes backwards when a higher position has a row strictly before a lower one's row.

    Rows sort by time with nulls last, ties by position, so a position-p row
    precedes a position-q row (p > q) exactly when its time is smaller, or when
    it has a time and the q row has none.
    """
    cond = F.lit(False)
    positions = list(_positions())
    for p in positions:
        for q in positions:
            if p <= q:
                continue
            mp, Mq, nq = F.col(f"min_p{p + 1}"), F.col(f"max_p{q + 1}"), F.col(f"null_p{q + 1}")
            cond = cond | F.coalesce(mp < Mq, F.lit(False)) | F.coalesce(nq & mp.isNotNull(), F.lit(False))
    return cond


def _session_totals(events: DataFrame, column_rules) -> DataFrame:
    """Global totals from the session aggregate, with column-check counts carried through it."""
    per_session_counts = [
        F.count_if(_scope(ev) & pred).alias(f"v_{name}") for name, ev, pred, _, _ in column_rules
    ] + [F.count_if(_scope(ev)).alias(f"n_{name}") for name, ev, _, _, _ in column_rules if ev is not None]
    per_session_counts += [
        F.count_if(revenue_identity_violation()).alias("v_qa_revenue_identity"),
        *[F.count_if(F.col("event_name") == s).alias(f"stage_{i}") for i, s in enumerate(STAGE_NAMES, 1)],
    ]
    flags = session_flags_with(events, per_session_counts)
    sid = F.col("session_id")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flags.columns if c.startswith(("v_", "n_", "stage_"))]
    totals += [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_events"),
        F.count_if(sid.isNotNull() & order_violation()).alias("v_qa_event_order"),
        F.count_if(F.col("has_purchase") & ~F.col("has_checkout")).alias("v_qa_purchase_has_checkout"),
        F.count_if(F.col("has_checkout") & ~F.col("has_cart")).alias("v_qa_checkout_has_cart"),
        F.count_if(sid.isNotNull() & (F.col("starts") != 1)).alias("v_qa_single_session_start"),
    ]
    return flags.agg(*totals)


def session_flags_with(events: DataFrame, extra: Sequence[Column]) -> DataFrame:
    """``session_flags`` with extra per-session aggregate columns riding along."""
    pos = stage_position(F.col("event_name"))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("event_name") == "purchase").alias("has_purchase"),
        F.max(F.col("event_name") == "begin_checkout").alias("has_checkout"),
        F.max(F.col("event_name") == "add_to_cart").alias("has_cart"),
        F.count_if(F.col("event_name") == "session_start").alias("starts"),
        *extra,
    ]
    for p in _positions():
        tag = f"p{p + 1}"
        aggs += [
            F.min(F.when(pos == p, F.col("timestamp_ms"))).alias(f"min_{tag}"),
            F.max(F.when(pos == p, F.col("timestamp_ms"))).alias(f"max_{tag}"),
            F.max((pos == p) & F.col("timestamp_ms").isNull()).alias(f"null_{tag}"),
        ]
    return events.groupBy("session_id").agg(*aggs)


def repeated_transactions(events: DataFrame) -> DataFrame:
    """One row: number of distinct non-null transaction ids on two or more purchase rows."""
    per_id = (
        events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_id.agg(F.count_if(F.col("n") > 1).alias("v_qa_unique_transactions"))


def suite_rows(events: DataFrame) -> DataFrame:
    """The suite's report columns plus ``total_events`` and ``suite_order``, from one pass over ``events``."""
    rules = _column_rules()
    totals = _session_totals(events, rules).crossJoin(repeated_transactions(events))
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"stage_{i}") == 0, F.lit(s)) for i, s in enumerate(STAGE_NAMES, 1)])
    )
    entries = []
    order = 0
    for name, ev, _, critical, detail in rules:
        order += 1
        present = F.lit(True) if ev is None else (F.col(f"n_{name}") > 0)
        entries.append(
            F.struct(
                F.lit(order).alias("suite_order"),
                F.lit(name).alias("check"),
                F.lit("column").alias("level"),
                F.lit(ev or "all").alias("scope"),
                F.col(f"v_{name}").cast("long").alias("violations"),
                F.lit(critical).alias("critical"),
                F.lit(detail).alias("detail"),
                present.alias("present"),
            )
        )
    for name, critical, detail in CROSS_EVENT_CHECKS:
        order += 1
        if name == "qa_stage_coverage":
            v = F.size(missing).cast("long")
            det = F.concat(F.lit(detail + ": "), F.array_join(missing, ", "))
        else:
            v = F.col(f"v_{name}").cast("long")
            det = F.lit(detail)
        scope = "purchase" if name in ("qa_unique_transactions", "qa_revenue_identity") else "all"
        entries.append(
            F.struct(
                F.lit(order).alias("suite_order"),
                F.lit(name).alias("check"),
                F.lit("cross_event").alias("level"),
                F.lit(scope).alias("scope"),
                v.alias("violations"),
                F.lit(critical).alias("critical"),
                det.alias("detail"),
                F.lit(True).alias("present"),
            )
        )
    rows = totals.select(F.col("total_events").cast("long").alias("total_events"), F.inline(F.array(*entries)))
    return rows.where("present").select(
        "suite_order",
        "check",
        "level",
        "scope",
        "violations",
        F.when(F.col("violations") == 0, "PASS").otherwise("FAIL").alias("status"),
        "critical",
        F.concat(F.col("violations").cast("string"), F.lit(" - "), F.col("detail")).alias("detail"),
        "total_events",
    )


def quality_report(events: DataFrame) -> DataFrame:
    """The default 17-check suite: one row per check with level, scope, violations, status, criticality."""
    return suite_rows(events).select("check", "level", "scope", "violations", "status", "critical", "detail")


def summarize(suite_rows: DataFrame) -> DataFrame:
    """One-row summary of suite rows that carry ``total_events`` and ``suite_order``."""
    per_level = suite_rows.groupBy("level").agg(
        F.count_if(F.col("status") == "PASS").cast("long").alias("pass"),
        F.count_if(F.col("status") == "FAIL").cast("long").alias("fail"),
    )
    by_level = per_level.agg(
        F.map_from_entries(F.collect_list(F.struct("level", F.struct("pass", "fail")))).alias("by_level")
    )
    # suite rows are bounded by the number of checks, so collecting their names is bounded too
    main = suite_rows.agg(
        F.max("total_events").alias("total_events"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("total_pass"),
        F.count_if(F.col("status") == "FAIL").alias("total_fail"),
        F.sort_array(
            F.collect_list(F.when(F.col("critical") & (F.col("status") == "FAIL"), F.struct("suite_order", "check")))
        ).alias("_fc"),
    )
    return main.crossJoin(by_level).select(
        F.col("total_events").cast("long").alias("total_events"),
        F.col("total_checks").cast("long").alias("total_checks"),
        F.col("total_pass").cast("long").alias("total_pass"),
        F.col("total_fail").cast("long").alias("total_fail"),
        (F.col("total_fail") == 0).alias("passed"),
        F.transform("_fc", lambda s: s["check"]).alias("failed_critical"),
        F.coalesce("by_level", F.create_map().cast("map<string,struct<pass:bigint,fail:bigint>>")).alias("by_level"),
    )


def quality_summary(events: DataFrame) -> DataFrame:
    """One-row summary of the default suite over ``events``.

    ``total_events`` comes from the suite's own pass over the data, so an
    event table with no rows still yields one summary row.
    """
    rows = suite_rows(events)
    s = summarize(rows)
    totals = events.agg(F.count(F.lit(1)).alias("n"))
    return s.crossJoin(totals).select(
        F.coalesce("total_events", "n").alias("total_events"), *[c for c in s.columns if c != "total_events"]
    )


class QualityGateError(RuntimeError):
    """Raised when the quality gate is closed."""


def quality_gate(
    events: DataFrame,
    summary: DataFrame | None,
    allow_missing: bool = False,
    report: DataFrame | None = None,
) -> DataFrame:
    """Return ``events`` unchanged when the quality summary passed; raise otherwise.

    Reads the one summary row (and, to name every failed check, the report's
    few rows).  A missing or empty summary raises unless ``allow_missing``.
    """
    row = None if summary is None else summary.select("passed", "total_fail", "failed_critical").first()
    if row is None:
        if allow_missing:
            return events
        raise QualityGateError("quality gate closed: no quality summary exists")
    if not row["passed"]:
        names = failed_checks(report) if report is not None else list(row["failed_critical"])
        raise QualityGateError(
            f"quality gate closed: {row['total_fail']} check(s) failed: {', '.join(names)}; "
            f"critical failures: {', '.join(row['failed_critical']) or 'none'}"
        )
    return events


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks of a suite report (bounded by the number of checks)."""
    return [r["check"] for r in report.where(F.col("status") == "FAIL").select("check").collect()]


# Single checks, each a one-row (or, for an absent scope, empty) frame.


def column_check(events: DataFrame, name: str) -> DataFrame:
    """One default column check by name; empty when its scope event has no rows."""
    rules = {r[0]: r for r in _column_rules()}
    _, ev, pred, _, _ = rules[name]
    agg = events.agg(
        F.count_if(_scope(ev)).alias("n"),
        F.count_if(_scope(ev) & pred).cast("long").alias("violations"),
    )
    if ev is not None:
        agg = agg.where(F.col("n") > 0)
    return agg.select("violations")


def unique_transactions(events: DataFrame) -> DataFrame:
    return repeated_transactions(events).select(F.col("v_qa_unique_transactions").cast("long").alias("violations"))


def _session_check(events: DataFrame, expr: Column) -> DataFrame:
    return session_flags(events).agg(F.count_if(expr).cast("long").alias("violations"))


def event_order(events: DataFrame) -> DataFrame:
    return _session_check(events, F.col("session_id").isNotNull() & order_violation())


def purchase_has_checkout(events: DataFrame) -> DataFrame:
    return _session_check(events, F.col("has_purchase") & ~F.col("has_checkout"))


def checkout_has_cart(events: DataFrame) -> DataFrame:
    return _session_check(events, F.col("has_checkout") & ~F.col("has_cart"))


def single_session_start(events: DataFrame) -> DataFrame:
    sid = events.where(F.col("session_id").isNotNull())
    return (
        sid.groupBy("session_id")
        .agg(F.count_if(F.col("event_name") == "session_start").alias("starts"))
        .agg(F.count_if(F.col("starts") != 1).cast("long").alias("violations"))
    )


def revenue_identity(events: DataFrame) -> DataFrame:
    return events.agg(F.count_if(revenue_identity_violation()).cast("long").alias("violations"))


def stage_coverage(events: DataFrame) -> DataFrame:
    counts = events.agg(*[F.count_if(F.col("event_name") == s).alias(f"c{i}") for i, s in enumerate(STAGE_NAMES, 1)])
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"c{i}") == 0, F.lit(s)) for i, s in enumerate(STAGE_NAMES, 1)])
    )
    return counts.select(F.size(missing).cast("long").alias("violations"), missing.alias("missing_stages"))


# Extended checks from the tracking plan.


def required_parameters(plan: DataFrame) -> list[tuple[str, str, int]]:
    """The (event, parameter, position) triples that the plan marks required, each parameter at its first position.

    The plan is a hand-kept document, so its distinct entries fit on the driver.
    """
    required = plan.where("required").groupBy("event_name", "parameter").agg(F.min("position").alias("position"))
    named = required.where("event_name is not null and parameter is not null")
    return sorted((r["event_name"], r["parameter"], int(r["position"] or 0)) for r in named.collect())


def missing_params_column(triples: list[tuple[str, str, int]], columns: Sequence[str]) -> Column:
    """Array of the required parameters that are null in the row, in plan order; empty for other events.

    A required parameter that is none of the event ``columns`` is missing in every row of its event.
    """
    none = F.array().cast("array<string>")
    by_event: dict[str, list[tuple[int, str]]] = {}
    for event, parameter, position in triples:
        by_event.setdefault(event, []).append((position, parameter))
    expr = none
    for event, params in sorted(by_event.items()):
        lacking = [F.when(F.col(p).isNull() if p in columns else F.lit(True), F.array(F.lit(p))).otherwise(none) for _, p in sorted(params)]
        expr = F.when(F.col("event_name") == event, F.concat(*lacking)).otherwise(expr)
    return expr


def required_params_check(events: DataFrame, triples: list[tuple[str, str, int]]) -> DataFrame:
    """Per required (event, parameter): rows missing it, and rows for which it is the first one missing.

    Only rows that lack something are expanded, and they are counted before the shuffle.
    """
    lacking = events.select("event_name", F.posexplode(missing_params_column(triples, events.columns)).alias("place", "parameter"))
    counted = lacking.groupBy("event_name", "parameter").agg(
        F.count(F.lit(1)).alias("violations"), F.count_if(F.col("place") == 0).alias("first_missing_rows")
    )
    required = events.sparkSession.createDataFrame([t[:2] for t in triples], "event_name string, parameter string")
    return required.join(counted, ["event_name", "parameter"], "left").na.fill(0, ["violations", "first_missing_rows"])


def contract_values(events: DataFrame) -> DataFrame:
    """Row rules of the tracking plan that the default suite does not cover."""
    rules = [
        ("session_id_empty", F.col("session_id") == ""),
        ("user_id_empty", F.col("user_pseudo_id") == ""),
        (
            "item_id_empty",
            F.col("event_name").isin("view_item", "add_to_cart") & (F.col("item_id").isNull() | (F.col("item_id") == "")),
        ),
        ("timestamp_not_positive", F.col("timestamp_ms") <= 0),
        ("cart_price_not_positive", (F.col("event_name") == "add_to_cart") & (clean_double("price") <= 0)),
        ("items_count_below_one", (F.col("event_name") == "begin_checkout") & (F.col("cart_items_count") < 1)),
    ]
    agg = events.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in rules])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n, _ in rules]))
    )


# Timed prerequisites: (rule order, dependent event, prerequisite event, same item required).
PRECEDENCE_RULES: tuple[tuple[int, str, str, bool], ...] = (
    (1, "view_item", "session_start", False),
    (2, "add_to_cart", "view_item", True),
    (3, "begin_checkout", "add_to_cart", False),
    (4, "purchase", "begin_checkout", False),
)


def precedence(events: DataFrame) -> DataFrame:
    """Funnel events with no prerequisite at or before them in the same session.

    Each timed row takes its roles in the rules (a view is a dependent of rule
    1 and a prerequisite of rule 2, and so on).  Prerequisite rows reduce to
    their earliest time per (rule, session[, item]) by hash aggregation, and
    dependents are joined to those minimums on the same key: two passes over
    the events, and adaptive execution splits a skewed session in the join.
    A null item never matches.
    """
    name = F.col("event_name")
    item = F.col("item_id")
    roles = []
    for order, dependent, prerequisite, same_item in PRECEDENCE_RULES:
        key = item if same_item else F.lit("")
        roles.append(F.when(name == dependent, F.struct(F.lit(order).alias("rule"), key.alias("k"), F.lit(False).alias("pre"))))
        roles.append(F.when(name == prerequisite, F.struct(F.lit(order).alias("rule"), key.alias("k"), F.lit(True).alias("pre"))))
    timed = events.where(F.col("session_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    r = (
        timed.select("session_id", F.col("timestamp_ms").alias("ts"), F.explode(F.array(*roles)).alias("x"))
        .where(F.col("x").isNotNull())
        .select("session_id", "ts", "x.rule", "x.k", "x.pre")
    )
    firsts = r.where(F.col("pre") & F.col("k").isNotNull()).groupBy("rule", "session_id", "k").agg(F.min("ts").alias("first"))
    deps = r.where(~F.col("pre"))
    j = deps.join(firsts, ["rule", "session_id", "k"], "left")
    counts = j.groupBy("rule").agg(F.count_if(F.col("first").isNull() | (F.col("first") > F.col("ts"))).alias("v"))
    rules = events.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(o).alias("rule"), F.lit(d).alias("event_name")) for o, d, _, _ in PRECEDENCE_RULES]))
    )
    return (
        rules.join(counts, "rule", "left")
        .orderBy("rule")
        .select("event_name", F.coalesce("v", F.lit(0)).cast("long").alias("violations"))
    )


def zero_revenue_days(daily_revenue: DataFrame, start: str, end: str) -> DataFrame:
    """Days of [start, end] whose daily revenue row is absent or zero."""
    spark = daily_revenue.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("event_date")
    )
    rev = daily_revenue.select("event_date", F.col("total_revenue").alias("rev"))
    j = days.join(rev, "event_date", "left")
    return (
        j.where(F.col("rev").isNull() | (F.col("rev") == 0))
        .select(
            "event_date",
            F.lit(0.0).alias("revenue"),
            F.when(F.col("rev").isNull(), "absent").otherwise("zero").alias("reason"),
        )
        .orderBy("event_date")
    )


# DuckDB statements of the checks over a view ``shop_events``, by brute force
# (windows and set differences rather than the aggregates above); the tests
# compare each check with its statement.
_FUNNEL_IN = "('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')"


def _scoped_sql(event: str, predicate: str) -> str:
    return (
        f"SELECT count(*) FILTER (WHERE {predicate})::BIGINT AS violations FROM shop_events "
        f"WHERE event_name = '{event}' HAVING count(*) > 0"
    )


QA_EVENT_NAME_SQL = f"SELECT count(*) FILTER (WHERE event_name NOT IN {_FUNNEL_IN})::BIGINT AS violations FROM shop_events"
QA_SESSION_ID_SQL = "SELECT count(*) FILTER (WHERE session_id IS NULL)::BIGINT AS violations FROM shop_events"
QA_USER_ID_SQL = "SELECT count(*) FILTER (WHERE user_pseudo_id IS NULL)::BIGINT AS violations FROM shop_events"
QA_TIMESTAMP_SQL = "SELECT count(*) FILTER (WHERE timestamp_ms IS NULL)::BIGINT AS violations FROM shop_events"
QA_DEVICE_SQL = (
    "SELECT count(*) FILTER (WHERE device_category NOT IN ('desktop', 'mobile', 'tablet'))::BIGINT AS violations "
    "FROM shop_events"
)
QA_PRICE_SQL = _scoped_sql("view_item", "NOT isnan(price) AND price < 0.01")
QA_CURRENCY_SQL = _scoped_sql("view_item", "currency <> 'USD'")
QA_QUANTITY_SQL = _scoped_sql("add_to_cart", "quantity < 1")
QA_CART_VALUE_SQL = _scoped_sql("begin_checkout", "NOT isnan(cart_value) AND cart_value < 0.01")
QA_REVENUE_SQL = _scoped_sql("purchase", "NOT isnan(revenue) AND revenue < 0.01")
QA_TRANSACTION_ID_SQL = _scoped_sql("purchase", "transaction_id IS NULL")

QA_UNIQUE_TRANSACTIONS_SQL = """
SELECT count(*)::BIGINT AS violations FROM (
  SELECT transaction_id FROM shop_events
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
  GROUP BY transaction_id HAVING count(*) > 1)
"""

QA_EVENT_ORDER_SQL = """
WITH p AS (
  SELECT session_id, timestamp_ms,
    CASE event_name WHEN 'session_start' THEN 0 WHEN 'view_item' THEN 1 WHEN 'add_to_cart' THEN 2
      WHEN 'begin_checkout' THEN 3 WHEN 'purchase' THEN 4 ELSE -1 END AS pos
  FROM shop_events WHERE session_id IS NOT NULL),
l AS (
  SELECT session_id, pos,
    lag(pos) OVER (PARTITION BY session_id ORDER BY timestamp_ms ASC NULLS LAST, pos) AS prev
  FROM p)
SELECT count(DISTINCT session_id) FILTER (WHERE pos < prev)::BIGINT AS violations FROM l
"""

QA_PURCHASE_HAS_CHECKOUT_SQL = """
SELECT count(*)::BIGINT AS violations FROM (
  SELECT session_id FROM shop_events GROUP BY session_id
  HAVING bool_or(event_name = 'purchase') AND NOT bool_or(event_name = 'begin_checkout'))
"""

QA_CHECKOUT_HAS_CART_SQL = """
SELECT count(*)::BIGINT AS violations FROM (
  SELECT session_id FROM shop_events GROUP BY session_id
  HAVING bool_or(event_name = 'begin_checkout') AND NOT bool_or(event_name = 'add_to_cart'))
"""

QA_REVENUE_IDENTITY_SQL = """
WITH z AS (
  SELECT
    CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END::DECIMAL(18,6) AS r,
    CASE WHEN cart_value IS NULL OR isnan(cart_value) THEN 0 ELSE cart_value END::DECIMAL(18,6) AS c,
    CASE WHEN shipping IS NULL OR isnan(shipping) THEN 0 ELSE shipping END::DECIMAL(18,6) AS s,
    CASE WHEN tax IS NULL OR isnan(tax) THEN 0 ELSE tax END::DECIMAL(18,6) AS t
  FROM shop_events WHERE event_name = 'purchase')
SELECT count(*) FILTER (WHERE round(r, 2) <> round(c + s + t, 2))::BIGINT AS violations FROM z
"""

QA_SINGLE_SESSION_START_SQL = """
SELECT count(*)::BIGINT AS violations FROM (
  SELECT session_id FROM shop_events WHERE session_id IS NOT NULL
  GROUP BY session_id HAVING count(*) FILTER (WHERE event_name = 'session_start') <> 1)
"""

QA_CONTRACT_VALUES_SQL = """
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 1 AS o, 'session_id_empty' AS rule, count(*) FILTER (WHERE session_id = '') AS violations FROM shop_events
  UNION ALL SELECT 2, 'user_id_empty', count(*) FILTER (WHERE user_pseudo_id = '') FROM shop_events
  UNION ALL SELECT 3, 'item_id_empty', count(*) FILTER (
    WHERE event_name IN ('view_item', 'add_to_cart') AND (item_id IS NULL OR item_id = '')) FROM shop_events
  UNION ALL SELECT 4, 'timestamp_not_positive', count(*) FILTER (WHERE timestamp_ms <= 0) FROM shop_events
  UNION ALL SELECT 5, 'cart_price_not_positive', count(*) FILTER (
    WHERE event_name = 'add_to_cart' AND NOT isnan(price) AND price <= 0) FROM shop_events
  UNION ALL SELECT 6, 'items_count_below_one', count(*) FILTER (
    WHERE event_name = 'begin_checkout' AND cart_items_count < 1) FROM shop_events)
ORDER BY o
"""

QA_PRECEDENCE_SQL = """
WITH e AS (SELECT * FROM shop_events WHERE session_id IS NOT NULL AND timestamp_ms IS NOT NULL),
rules(o, event_name, prerequisite, same_item) AS (VALUES
  (1, 'view_item', 'session_start', false), (2, 'add_to_cart', 'view_item', true),
  (3, 'begin_checkout', 'add_to_cart', false), (4, 'purchase', 'begin_checkout', false))
SELECT r.event_name, (
  SELECT count(*) FROM e d WHERE d.event_name = r.event_name AND NOT EXISTS (
    SELECT 1 FROM e p WHERE p.session_id = d.session_id AND p.event_name = r.prerequisite
      AND p.timestamp_ms <= d.timestamp_ms AND (NOT r.same_item OR p.item_id = d.item_id)))::BIGINT AS violations
FROM rules r ORDER BY r.o
"""

QA_STAGE_COVERAGE_SQL = """
WITH s(o, stage) AS (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'),
                            (4, 'begin_checkout'), (5, 'purchase')),
m AS (SELECT o, stage FROM s WHERE stage NOT IN (SELECT event_name FROM shop_events WHERE event_name IS NOT NULL))
SELECT (SELECT count(*) FROM m)::BIGINT AS violations,
       coalesce((SELECT list(stage ORDER BY o) FROM m), []::VARCHAR[]) AS missing_stages
"""
