"""Users apart from ordinary shoppers: crawlers that only browse, and owners of carts never bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import MONEY, clean_double, money, round_dec
from shopfunnel.operators.events import date_range_filter, utc_instant
from shopfunnel.schema import EVENT_COLUMNS
from shopfunnel.sources.tables import materialize

SHOPPING_EVENTS = ("add_to_cart", "begin_checkout", "purchase")
VIEWS_A_SHOPPING_EVENT = 100


def crawler_users(events: DataFrame) -> DataFrame:
    """Users that view more products than the busiest shopper does without shopping themselves.

    A shopper has a shopping event for every ``VIEWS_A_SHOPPING_EVENT`` product views at least.
    Without any shopper there is no measure, and no crawler.
    """
    by_session = events.where("user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id", "session_id").agg(
        F.count_if(F.col("event_name") == "view_item").alias("product_views"),
        F.count_if(F.col("event_name").isin(*SHOPPING_EVENTS)).alias("shopping"),
        F.count("*").alias("events"),
    )
    users = by_session.groupBy("user_pseudo_id").agg(
        F.count("session_id").alias("sessions"), *[F.sum(c).alias(c) for c in ("product_views", "shopping", "events")]
    )
    shops = (F.col("shopping") > 0) & (F.col("shopping") * VIEWS_A_SHOPPING_EVENT >= F.col("product_views"))
    users = materialize(users.withColumn("shops", shops), "user_activity")
    busiest = users.where("shops").agg(F.max("product_views").alias("shopper_max_views"))
    crawlers = users.where("NOT shops").join(busiest, F.col("product_views") > F.col("shopper_max_views"))
    return crawlers.select("user_pseudo_id", "sessions", "product_views", "events", "shopper_max_views")


def abandoned_carts(events: DataFrame, start, end) -> DataFrame:
    """Carts of the period, one per user and session, whose owner bought nothing at or after the first item.

    Exact repeats of an event count once.  Items without a usable price and quantity add nothing to
    ``units`` and ``cart_value``.
    """
    timed = events.where(date_range_filter(start, end) & F.col("session_id").isNotNull() & F.col("user_pseudo_id").isNotNull())
    owner = ["user_pseudo_id", "session_id"]
    usable = clean_double("price").isNotNull() & F.col("quantity").isNotNull()
    lines = timed.where("event_name = 'add_to_cart'").select(*EVENT_COLUMNS).distinct()
    carts = lines.groupBy(*owner).agg(
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        F.array_sort(F.collect_set(F.when(F.col("item_id") != "", F.col("item_id")))).alias("item_ids"),
        F.coalesce(F.sum(F.when(usable, F.col("quantity"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(usable, money("price") * F.col("quantity").cast("decimal(20,0)"))), F.lit(0).cast(MONEY)).alias("value"),
    )
    checkouts = timed.where("event_name = 'begin_checkout'").select(*owner).distinct().withColumn("checkout", F.lit(True))
    bought = timed.where("event_name = 'purchase'").groupBy("user_pseudo_id").agg(F.max("timestamp_ms").alias("bought_ms"))
    left = carts.join(bought, "user_pseudo_id", "left").where("bought_ms IS NULL OR bought_ms < first_ms").join(checkouts, owner, "left")
    return left.select(
        *owner,
        utc_instant("first_ms").alias("first_added"),
        utc_instant("last_ms").alias("last_added"),
        F.coalesce("checkout", F.lit(False)).alias("reached_checkout"),
        "item_ids",
        "units",
        round_dec("value", 2).alias("cart_value"),
    )


# DuckDB statements over a view ``shop_events``, used by the tests as references.
CRAWLER_USERS_SQL = """
WITH u AS (
  SELECT user_pseudo_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_name = 'view_item') AS product_views,
    count(*) AS events, count(*) FILTER (WHERE event_name IN ('add_to_cart', 'begin_checkout', 'purchase')) AS shopping
  FROM shop_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
m AS (SELECT max(product_views) AS busiest FROM u WHERE shopping > 0 AND 100 * shopping >= product_views)
SELECT user_pseudo_id, sessions, product_views, events, busiest AS shopper_max_views FROM u, m
WHERE NOT (shopping > 0 AND 100 * shopping >= product_views) AND product_views > busiest
"""

ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM shop_events WHERE timestamp_ms >= 1709251200000 AND timestamp_ms < 1717113600000
    AND session_id IS NOT NULL AND user_pseudo_id IS NOT NULL),
c AS (
  SELECT user_pseudo_id, session_id, min(timestamp_ms) AS t0, max(timestamp_ms) AS t1,
    coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE item_id <> '')), []) AS items,
    sum(quantity) FILTER (WHERE NOT isnan(price)) AS units,
    sum(TRY_CAST(price AS DECIMAL(18,6)) * quantity) AS worth
  FROM e WHERE event_name = 'add_to_cart' GROUP BY 1, 2)
SELECT user_pseudo_id, session_id, make_timestamp(t0 * 1000) AS first_added, make_timestamp(t1 * 1000) AS last_added,
  EXISTS (FROM e WHERE e.user_pseudo_id = c.user_pseudo_id AND e.session_id = c.session_id AND event_name = 'begin_checkout') AS reached_checkout,
  items AS item_ids, coalesce(units, 0)::BIGINT AS units, round(coalesce(worth, 0), 2)::DOUBLE AS cart_value
FROM c
WHERE NOT EXISTS (FROM e WHERE e.user_pseudo_id = c.user_pseudo_id AND event_name = 'purchase' AND timestamp_ms >= t0)
"""
