"""Credit for each sale, shared among the channels of the buyer's sessions up to it.

A sale after ``k`` sessions gives each of them one ``k``-th of its revenue.  So a session's credit is
the sum, over the user's sales from that session on, of revenue by place: a running sum, with no
session paired with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.operators.reports import SESSION_FACTS_SQL
from shopfunnel.sources.tables import materialize

CREDITS = ("first_touch_revenue", "last_touch_revenue", "linear_revenue", "assisted_journeys")


def _later_sums(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``later_<column>``: each column's sum over the user's sessions from the row's own on.

    Sums run within an hour and then over hours, so a user with very many sessions is
    spread over as many tasks as hours.
    """
    hours = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    onward = Window.partitionBy("user_pseudo_id", "hour").orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    by_hour = sessions.groupBy("user_pseudo_id", "hour").agg(*[F.sum(c).alias(c) for c in columns])
    after = by_hour.select("user_pseudo_id", "hour", *[F.coalesce(F.sum(c).over(hours), F.lit(0)).alias(f"after_{c}") for c in columns])
    totals = [(F.sum(c).over(onward) + F.col(f"after_{c}")).alias(f"later_{c}") for c in columns]
    return sessions.join(after, ["user_pseudo_id", "hour"]).select(*sessions.columns, *totals)


def _placed(sessions: DataFrame) -> DataFrame:
    """Add ``place``: the session's number among its user's, by start and then id, from 1."""
    own = Window.partitionBy("user_pseudo_id", "hour").orderBy("first_ts", "session_id")
    hours = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = sessions.groupBy("user_pseudo_id", "hour").agg(F.count("*").alias("n"))
    before = by_hour.select("user_pseudo_id", "hour", F.coalesce(F.sum("n").over(hours), F.lit(0)).alias("before"))
    return sessions.join(before, ["user_pseudo_id", "hour"]).withColumn("place", F.row_number().over(own) + F.col("before")).drop("before")


def channel_attribution(facts: DataFrame) -> DataFrame:
    """Per channel of the session facts: revenue credited by first touch, last touch and equal shares, and journeys assisted.

    Every session with a conversion closes a journey of all its user's sessions up to it; without a user
    it is a journey of its own.  A channel assists a journey when it brought one of the earlier sessions.
    Credits are not rounded; each adds up to the revenue of all sessions.
    """
    facts = materialize(facts.select("user_pseudo_id", "session_id", "traffic_source", "first_ts", "conversions", "revenue"), "journey_sessions")
    buyers = facts.where("conversions > 0 AND user_pseudo_id IS NOT NULL").select("user_pseudo_id").distinct()
    sessions = facts.join(buyers, "user_pseudo_id", "left_semi").withColumn("hour", F.floor(F.unix_seconds("first_ts") / 3600))
    sessions = _placed(sessions).withColumns({
        "sale": (F.col("conversions") > 0).cast("long"),
        "share": F.when(F.col("conversions") > 0, F.col("revenue") / F.col("place")).otherwise(0.0),
    })
    sessions = _later_sums(materialize(sessions, "journey_places"), ["sale", "share", "revenue"])
    none, no_journeys = F.lit(0.0), F.lit(0).cast("long")
    alone = F.when(F.col("user_pseudo_id").isNull(), F.col("revenue")).otherwise(none)
    closing = facts.select("traffic_source", alone.alias("first"), "revenue", alone.alias("linear"), no_journeys.alias("assisted"))
    shared = sessions.select(
        "traffic_source", F.when(F.col("place") == 1, F.col("later_revenue")).otherwise(none), none, "later_share", no_journeys
    )
    # a channel assists all of its user's journeys that end after its first session
    opened = sessions.groupBy("user_pseudo_id", "traffic_source").agg(
        F.min(F.struct("place", (F.col("later_sale") - F.col("sale")).alias("journeys"))).alias("first")
    )
    assisted = opened.select("traffic_source", none, none, none, "first.journeys")
    credits = closing.union(shared).union(assisted).toDF("traffic_source", *CREDITS)
    return credits.groupBy("traffic_source").agg(*[F.sum(c).alias(c) for c in CREDITS])


# DuckDB statement over a view ``shop_events``, used by the tests as a reference: it pairs each
# buying session with all sessions of its journey.
CHANNEL_ATTRIBUTION_SQL = f"""
WITH s AS ({SESSION_FACTS_SQL}),
journey AS (
  SELECT c.session_id AS closing, c.revenue, s.session_id, s.traffic_source,
    row_number() OVER (PARTITION BY c.session_id ORDER BY s.first_ts, s.session_id) AS place,
    count(*) OVER (PARTITION BY c.session_id) AS size
  FROM s c JOIN s ON s.session_id = c.session_id OR (s.user_pseudo_id = c.user_pseudo_id
    AND (s.first_ts < c.first_ts OR (s.first_ts = c.first_ts AND s.session_id < c.session_id)))
  WHERE c.conversions > 0)
SELECT traffic_source,
  coalesce(sum(revenue) FILTER (WHERE place = 1), 0) AS first_touch_revenue,
  coalesce(sum(revenue) FILTER (WHERE session_id = closing), 0) AS last_touch_revenue,
  coalesce(sum(revenue / size), 0) AS linear_revenue,
  count(DISTINCT closing) FILTER (WHERE session_id <> closing)::BIGINT AS assisted_journeys
FROM (SELECT closing, revenue, session_id, traffic_source, place, size FROM journey
  UNION ALL SELECT DISTINCT NULL, NULL::DOUBLE, NULL, traffic_source, NULL::BIGINT, NULL::BIGINT FROM s)
GROUP BY traffic_source
"""
