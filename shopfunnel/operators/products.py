"""Product and channel-day funnels: per item, the sessions that viewed it and
the sessions that put it in the cart; per channel and day, the sessions that
bought.

Item popularity is heavily skewed, so the plan never gathers one item's rows
in one place before they are reduced: the first aggregation is keyed by
(item, session), which spreads a hot item over its many sessions, and its
map-side combine already folds repeated views of one session; the second
aggregation by item then combines one flag row per (item, session) with
partial sums before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import int_ratio
from shopfunnel.operators.events import utc_date


def item_view_to_cart(events: DataFrame) -> DataFrame:
    """Per ``item_id``: sessions viewing it, sessions adding it to the cart, the view-to-cart rate and carts without a view.

    Counts ``view_item`` and ``add_to_cart`` rows with an item id and a
    session id.  ``viewed_and_carted`` counts sessions that did both, in any
    order; ``carted_unviewed`` those that added the item without viewing it
    in the session.  ``view_to_cart_pct`` is viewed-and-carted sessions per
    100 viewing sessions (two decimals, half away from zero); null for items
    nobody viewed.
    """
    name = F.col("event_name")
    pairs = (
        events.where(
            name.isin("view_item", "add_to_cart") & F.col("item_id").isNotNull() & F.col("session_id").isNotNull()
        )
        .groupBy("item_id", "session_id")
        .agg(
            F.max(name == "view_item").alias("viewed"),
            F.max(name == "add_to_cart").alias("carted"),
        )
    )
    viewed, carted = F.col("viewed"), F.col("carted")
    per_item = pairs.groupBy("item_id").agg(
        F.count_if(viewed).alias("view_sessions"),
        F.count_if(carted).alias("cart_sessions"),
        F.count_if(viewed & carted).alias("viewed_and_carted"),
        F.count_if(carted & ~viewed).alias("carted_unviewed"),
    )
    return per_item.select(
        "item_id",
        "view_sessions",
        "cart_sessions",
        "viewed_and_carted",
        "carted_unviewed",
        int_ratio("viewed_and_carted", "view_sessions", 2).alias("view_to_cart_pct"),
    )


# Brute-force DuckDB statement over the raw events, for testing the product funnel.
ITEM_VIEW_TO_CART_SQL = """
WITH p AS (
  SELECT item_id, session_id,
    bool_or(event_name = 'view_item') AS viewed, bool_or(event_name = 'add_to_cart') AS carted
  FROM shop_events
  WHERE event_name IN ('view_item', 'add_to_cart') AND item_id IS NOT NULL AND session_id IS NOT NULL
  GROUP BY 1, 2),
i AS (
  SELECT item_id, count(*) FILTER (WHERE viewed) AS view_sessions, count(*) FILTER (WHERE carted) AS cart_sessions,
    count(*) FILTER (WHERE viewed AND carted) AS viewed_and_carted,
    count(*) FILTER (WHERE carted AND NOT viewed) AS carted_unviewed
  FROM p GROUP BY 1)
SELECT *, CASE WHEN view_sessions > 0
  THEN ((2 * viewed_and_carted * 10000 + view_sessions) // (2 * view_sessions)) / 100.0 END AS view_to_cart_pct
FROM i
"""


def channel_daily_conversion(events: DataFrame) -> DataFrame:
    """Per channel and UTC date: sessions, sessions with a purchase, and the conversion rate.

    A session takes the channel and UTC date of its earliest timed event
    (ties go to the smaller channel, null first); only rows with a session id
    and an event time count.  ``purchasing_sessions`` have a ``purchase``
    event at any time; ``conversion_pct`` is two decimals, half away from
    zero.  Both aggregations combine map-side, so a hot session or day is
    reduced before its shuffle.
    """
    timed = events.where(F.col("session_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    sessions = timed.groupBy("session_id").agg(
        F.min(F.struct("timestamp_ms", "traffic_source")).alias("first"),
        F.max(F.col("event_name") == "purchase").alias("purchased"),
    )
    per_day = sessions.groupBy(
        F.col("first.traffic_source").alias("traffic_source"),
        utc_date(F.col("first.timestamp_ms")).alias("utc_date"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("purchased").alias("purchasing_sessions"),
    )
    return per_day.select(
        "traffic_source",
        "utc_date",
        "sessions",
        "purchasing_sessions",
        int_ratio("purchasing_sessions", "sessions", 2).alias("conversion_pct"),
    )


# Brute-force DuckDB statement over the raw events, for testing the channel-day conversion.
CHANNEL_DAILY_CONVERSION_SQL = """
WITH t AS (
  SELECT * FROM shop_events WHERE session_id IS NOT NULL AND timestamp_ms IS NOT NULL),
f AS (
  SELECT session_id, traffic_source, timestamp_ms FROM (
    SELECT session_id, traffic_source, timestamp_ms, row_number() OVER (
      PARTITION BY session_id ORDER BY timestamp_ms, traffic_source NULLS FIRST) AS rn FROM t) WHERE rn = 1),
p AS (
  SELECT session_id, bool_or(event_name = 'purchase') AS purchased FROM t GROUP BY 1),
d AS (
  SELECT f.traffic_source, make_date(1970, 1, 1) + CAST(floor(f.timestamp_ms / 86400000) AS INTEGER) AS utc_date,
    count(*) AS sessions, count(*) FILTER (WHERE p.purchased) AS purchasing_sessions
  FROM f JOIN p USING (session_id) GROUP BY 1, 2)
SELECT traffic_source, utc_date, sessions, purchasing_sessions,
  ((2 * purchasing_sessions * 10000 + sessions) // (2 * sessions)) / 100.0 AS conversion_pct
FROM d
"""
