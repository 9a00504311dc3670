"""How likely a cart ends in a purchase, judged when its first item goes in."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.functions.numeric import clean_double
from shopfunnel.operators.events import date_range_filter, utc_date, utc_instant

KINDS = ("device_category", "traffic_source", "operating_system", "item_category")
NUMBERS = ("price", "quantity", "views", "waited", "evening", "weekend")


def cart_features(events: DataFrame, start, end) -> DataFrame:
    """One row per session with a cart: when it began, whether a purchase followed, and what was known at its first item.

    Nothing after the first item enters the features, and repeated rows change nothing.
    """
    timed = events.where(date_range_filter(start, end) & (F.col("session_id") != ""))
    item = F.struct("timestamp_ms", *KINDS, clean_double("price").alias("price"), "quantity")
    added, bought = F.col("event_name") == "add_to_cart", F.col("event_name") == "purchase"
    carts = timed.where(added | bought).groupBy("session_id").agg(
        F.min(F.when(added, item)).alias("item"), F.max(F.when(bought, F.col("timestamp_ms"))).alias("last_purchase")
    ).where("item IS NOT NULL")
    until_then = timed.select("session_id", "event_name", F.col("timestamp_ms").alias("at")).join(carts, "session_id").where("at <= item.timestamp_ms")
    known = until_then.groupBy("session_id").agg(
        F.first("item").alias("item"),
        F.first("last_purchase").alias("last_purchase"),
        F.min("at").alias("began"),
        F.count_distinct(F.when(F.col("event_name") == "view_item", F.col("at"))).alias("views"),
    )
    first = F.col("item.timestamp_ms")
    hour = F.floor(first / 3_600_000) % 24
    return known.select(
        "session_id",
        first.alias("first_ms"),
        F.coalesce(F.col("last_purchase") >= first, F.lit(False)).alias("purchased"),
        *[F.col(f"item.{k}").alias(k) for k in KINDS],
        F.log1p(F.greatest(F.coalesce("item.price", F.lit(0.0)), F.lit(0.0))).alias("price"),
        F.log1p(F.greatest(F.coalesce("item.quantity", F.lit(0)), F.lit(0))).alias("quantity"),
        F.log1p("views").alias("views"),
        F.log1p((first - F.col("began")) / 1000).alias("waited"),
        (hour >= 17).cast("double").alias("evening"),
        (F.weekday(utc_date(first)) >= 5).cast("double").alias("weekend"),
    )


def fit_cart_model(carts: DataFrame) -> PipelineModel:
    """A logistic regression on the features of ``carts``, which must hold at least one."""
    hashed = FeatureHasher(inputCols=[*KINDS, *NUMBERS], outputCol="features", numFeatures=1024)
    regression = LogisticRegression(labelCol="label", regParam=0.001)
    return Pipeline(stages=[hashed, regression]).fit(carts.withColumn("label", F.col("purchased").cast("double")))


def score_carts(carts: DataFrame, model: PipelineModel, held_out_from: dt.date | str) -> DataFrame:
    """Each cart with its purchase probability; carts begun on ``held_out_from`` or later are marked as held out."""
    return model.transform(carts).select(
        "session_id",
        utc_instant("first_ms").alias("first_added"),
        "purchased",
        (utc_date("first_ms") >= F.lit(str(held_out_from)).cast("date")).alias("held_out"),
        vector_to_array("probability")[1].alias("purchase_probability"),
    )


def held_out_figures(scored: DataFrame) -> dict[str, float | None]:
    """On held-out carts: the share of pairs in which the purchased cart scores higher, and mean probability less purchased share.

    The share is None unless both kinds of cart are there, the difference unless any cart is.
    """
    own = scored.where("held_out").select(F.col("purchased").cast("double").alias("label"), "purchase_probability")
    seen = own.agg(F.min("label").alias("low"), F.max("label").alias("high"), F.avg(F.col("purchase_probability") - F.col("label")).alias("excess")).first()
    ranking = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", numBins=0)
    return {"pairs_in_order": ranking.evaluate(own) if seen.low != seen.high else None, "mean_excess": seen.excess}
