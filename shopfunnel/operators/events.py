"""Event preparation: projection, period and dimension filters, stage labels,
purchase deduplication and order totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import clean_double, money
from shopfunnel.functions.stages import stage_label, stage_order
from shopfunnel.schema import EVENT_COLUMNS

MS_PER_DAY = 86_400_000


def utc_instant(ms: Column | str = "timestamp_ms") -> Column:
    """Epoch milliseconds as a timestamp (an instant; independent of the session time zone)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(ms)


def utc_date(ms: Column | str = "timestamp_ms") -> Column:
    """UTC calendar date of epoch milliseconds, computed without the session time zone."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    # floor() of a double is exact here: |ms| < 2**53
    return F.date_from_unix_date(days)


def normalize_events(events: DataFrame) -> DataFrame:
    """Common event fields plus ``event_ts`` and ``utc_date`` derived from ``timestamp_ms``."""
    return events.select(
        "event_name",
        "session_id",
        "user_pseudo_id",
        "device_category",
        "operating_system",
        "traffic_source",
        "timestamp_ms",
        utc_instant().alias("event_ts"),
        utc_date().alias("utc_date"),
    )


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def period_bounds(as_of: dt.date | str, days_back: int = 90) -> tuple[dt.date, dt.date]:
    """Inclusive (start, end) of the period ending at ``as_of``; 90 days back spans 91 dates."""
    end = _as_date(as_of)
    return end - dt.timedelta(days=days_back), end


def date_range_filter(start: dt.date | str, end: dt.date | str, ms: str = "timestamp_ms") -> Column:
    """Rows whose UTC date of ``ms`` lies in [start, end].

    Stated as a range on the raw millisecond column, so Parquet row groups are
    skipped by min/max statistics; null times never match.
    """
    epoch = dt.date(1970, 1, 1)
    lo = (_as_date(start) - epoch).days * MS_PER_DAY
    hi = ((_as_date(end) - epoch).days + 1) * MS_PER_DAY
    return (F.col(ms) >= F.lit(lo)) & (F.col(ms) < F.lit(hi))


def filter_period(events: DataFrame, as_of: dt.date | str, days_back: int = 90) -> DataFrame:
    """Events of the inclusive UTC period ``as_of - days_back .. as_of``."""
    start, end = period_bounds(as_of, days_back)
    return events.where(date_range_filter(start, end))


def filter_dimensions(
    events: DataFrame,
    event_name: Sequence[str] | str | None = None,
    device_category: Sequence[str] | str | None = None,
    traffic_source: Sequence[str] | str | None = None,
) -> DataFrame:
    """Exact equality / IN-list filters combined with AND; a null never matches."""
    cond = F.lit(True)
    for column, wanted in (
        ("event_name", event_name),
        ("device_category", device_category),
        ("traffic_source", traffic_source),
    ):
        if wanted is None:
            continue
        if isinstance(wanted, str):
            cond = cond & (F.col(column) == F.lit(wanted))
        else:
            cond = cond & F.col(column).isin(list(wanted))
    return events.where(cond)


def label_stages(events: DataFrame) -> DataFrame:
    """One row per distinct event name with its stage ordinal, label and row count."""
    return (
        events.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "event_name",
            stage_order("event_name").alias("stage_order"),
            stage_label("event_name").alias("stage_label"),
            "events",
        )
    )


def _first_purchase_key() -> Column:
    """Sort key of a purchase copy: earliest time (nulls last), then receipt, then smallest revenue."""
    return F.struct(
        F.col("timestamp_ms").isNull().alias("_ts_null"),
        F.col("timestamp_ms").alias("_ts"),
        F.col("received_at").isNull().alias("_rc_null"),
        F.col("received_at").alias("_rc"),
        F.col("revenue").isNull().alias("_rev_null"),
        F.col("revenue").alias("_rev"),
    )


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Of purchase rows sharing a non-null ``transaction_id``, the earliest one.

    A grouped ``min`` over a struct whose leading fields are the sort key and
    whose trailing fields are the whole row: map-side partial aggregation
    collapses a hot id (the empty string, say) before the shuffle, so no task
    ever holds all copies of one id.  Exact repeats reduce to one row.
    """
    cols = purchases.columns
    key = _first_purchase_key()
    row = F.struct(*[F.col(c) for c in cols])
    return (
        purchases.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(F.struct(key.alias("k"), row.alias("r"))).alias("_m"))
        .select(*[F.col("_m.r")[c].alias(c) for c in cols])
    )


def dedup_purchases(events: DataFrame) -> DataFrame:
    """Keep the first purchase per transaction id; pass every other row through unchanged."""
    is_purchase = F.col("event_name") == "purchase"
    keep_as_is = events.where(~is_purchase | is_purchase.isNull() | F.col("transaction_id").isNull())
    kept = first_purchases(events.where(is_purchase))
    return keep_as_is.unionByName(kept)


def deduplicated_purchases(events: DataFrame) -> DataFrame:
    """Purchase rows only, after deduplication by transaction id (null ids all stay)."""
    purchases = events.where(F.col("event_name") == "purchase")
    return purchases.where(F.col("transaction_id").isNull()).unionByName(first_purchases(purchases))


def order_totals(events: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Per session: cart value, units, tax, shipping and order total from add-to-cart lines.

    Lines are distinct ``add_to_cart`` rows with a session and a usable price and
    quantity.  Shipping is that of the session's first purchase (0 if none).
    Money is exact decimal arithmetic, rounded half-up to cents per column; tax is
    taken on the rounded cart value, and the total adds the rounded amounts, as on a receipt.
    """
    lines = (
        events.where(
            (F.col("event_name") == "add_to_cart")
            & F.col("session_id").isNotNull()
            & clean_double("price").isNotNull()
            & F.col("quantity").isNotNull()
        )
        .select(*EVENT_COLUMNS)
        .distinct()
    )
    carts = lines.groupBy("session_id").agg(
        F.sum(money("price") * F.col("quantity").cast("decimal(20,0)")).alias("cart"),
        F.sum("quantity").alias("item_count"),
    )
    first_purchase = (
        events.where((F.col("event_name") == "purchase") & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(
                F.struct(
                    F.col("timestamp_ms").isNull(),
                    F.col("timestamp_ms"),
                    F.col("received_at").isNull(),
                    F.col("received_at"),
                    money("shipping").alias("shipping"),
                )
            ).alias("_p")
        )
        .select("session_id", F.col("_p.shipping").alias("ship"))
    )
    rate = F.lit(tax_rate).cast("decimal(10,4)")
    c2 = F.round("cart", 2)
    t2 = F.round(c2 * rate, 2)
    s2 = F.round("ship", 2)
    return (
        carts.join(first_purchase, "session_id", "left")
        .withColumn("ship", F.coalesce("ship", F.lit(0).cast("decimal(18,6)")))
        .select(
            "session_id",
            c2.cast("double").alias("cart_value"),
            F.col("item_count").cast("long").alias("item_count"),
            t2.cast("double").alias("tax"),
            s2.cast("double").alias("shipping"),
            (c2 + s2 + t2).cast("double").alias("revenue"),
        )
    )


# DuckDB statements over a view ``shop_events``, used by the tests as references.
FILTER_PERIOD_SQL = "SELECT * FROM shop_events WHERE timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000"

FILTER_DIMENSIONS_SQL = """
SELECT * FROM shop_events
WHERE event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
  AND device_category IN ('desktop', 'mobile') AND traffic_source = 'Organic Search'
"""

DEDUP_PURCHASES_SQL = """
SELECT * FROM shop_events WHERE event_name IS DISTINCT FROM 'purchase' OR transaction_id IS NULL
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
    ORDER BY timestamp_ms ASC NULLS LAST, received_at ASC NULLS LAST, revenue ASC NULLS LAST) AS rn
  FROM shop_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)
WHERE rn = 1
"""

NORMALIZE_EVENTS_SQL = """
SELECT event_name, session_id, user_pseudo_id, device_category, operating_system, traffic_source, timestamp_ms,
  make_timestamp(timestamp_ms * 1000) AS event_ts,
  make_date(1970, 1, 1) + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS utc_date
FROM shop_events
"""

ORDER_TOTALS_SQL = """
WITH lines AS (
  SELECT DISTINCT * FROM shop_events
  WHERE event_name = 'add_to_cart' AND session_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND quantity IS NOT NULL),
carts AS (
  SELECT session_id, sum(price::DECIMAL(18,6) * quantity) AS cart, sum(quantity) AS items FROM lines GROUP BY 1),
ship AS (
  SELECT session_id, shipping FROM (
    SELECT session_id, shipping, row_number() OVER (PARTITION BY session_id
      ORDER BY timestamp_ms ASC NULLS LAST, received_at ASC NULLS LAST, shipping ASC NULLS LAST) AS rn
    FROM shop_events WHERE event_name = 'purchase' AND session_id IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT c.session_id, round(c.cart, 2) AS c2, c.items,
    round(round(c.cart, 2) * 0.08, 2) AS t2,
    round(CASE WHEN s.shipping IS NULL OR isnan(s.shipping) THEN 0 ELSE s.shipping END::DECIMAL(18,6), 2) AS s2
  FROM carts c LEFT JOIN ship s USING (session_id))
SELECT session_id, c2::DOUBLE AS cart_value, items::BIGINT AS item_count, t2::DOUBLE AS tax, s2::DOUBLE AS shipping,
  (c2 + s2 + t2)::DOUBLE AS revenue
FROM r
"""

LABEL_STAGES_SQL = """
SELECT event_name,
  CASE event_name WHEN 'session_start' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3
    WHEN 'begin_checkout' THEN 4 WHEN 'purchase' THEN 5 END AS stage_order,
  count(*)::BIGINT AS events
FROM shop_events GROUP BY event_name
"""
