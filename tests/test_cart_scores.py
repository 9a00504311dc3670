"""Purchase probabilities of carts: what they may know, how well they rank, and the saved model."""

from __future__ import annotations

import pytest
from helpers import events, rows_of
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfunnel.operators import cart_scores
from shopfunnel.plans.customers import learn_cart_scores
from shopfunnel.sources.tables import read_events, run_dir

PERIOD = ("2024-03-01", "2024-05-30")
MARCH = 1_709_251_200_000
FROM = "2024-05-03"


def row(name: str, session: str | None, seconds: int, **more) -> dict:
    return {"event_name": name, "session_id": session, "timestamp_ms": MARCH + 1000 * seconds, "device_category": "mobile", **more}


def test_what_is_known_at_the_first_item(spark):
    rows = [
        row("view_item", "s", 0), row("view_item", "s", 4), row("add_to_cart", "s", 9, price=float("nan"), quantity=1), row("view_item", "s", 10),
        row("add_to_cart", "s", 20, price=5.0), row("purchase", "s", 9), row("purchase", "early", 1), row("add_to_cart", "early", 2),
        row("add_to_cart", "", 1), row("add_to_cart", None, 1), row("purchase", "none", 1), row("ADD_TO_CART", "none", 1),
    ]
    carts = cart_scores.cart_features(events(spark, rows + rows), *PERIOD)
    found = carts.select("session_id", "first_ms", "purchased", "price", F.round(F.expm1("views")).alias("views"), F.round(F.expm1("waited")).alias("waited"))
    assert rows_of(found) == [("early", MARCH + 2000, False, 0, 0, 1), ("s", MARCH + 9000, True, 0, 2, 9)]


def test_later_rows_do_not_change_a_score(spark, data_root):
    shop = read_events(spark, str(data_root / "sf0.01"))
    folder = run_dir(spark, "cart_scores")
    scored = learn_cart_scores(cart_scores.cart_features(shop, *PERIOD), folder, FROM)
    assert scored.where("purchase_probability IS NULL OR purchase_probability NOT BETWEEN 0 AND 1").isEmpty()
    figures = spark.read.json(f"{folder}/held_out_figures").first()
    assert figures.pairs_in_order > 0.5 and abs(figures.mean_excess) < 0.1

    first = F.min(F.when(F.col("event_name") == "add_to_cart", F.col("timestamp_ms"))).over(Window.partitionBy("session_id"))
    until_then = shop.where("timestamp_ms BETWEEN 1709251200000 AND 1717113599999").withColumn("first", first).where("timestamp_ms <= first").drop("first")
    again = cart_scores.score_carts(cart_scores.cart_features(until_then, *PERIOD), PipelineModel.load(f"{folder}/model"), FROM)
    columns = ["session_id", "first_added", "held_out", "purchase_probability"]
    assert rows_of(again.select(columns)) == rows_of(scored.select(columns))


def test_carts_that_all_end_alike(spark):
    rows = [row("add_to_cart", str(n), n, price=float(n)) for n in range(5)]
    scored = learn_cart_scores(cart_scores.cart_features(events(spark, rows), *PERIOD), run_dir(spark, "cart_scores"), FROM)
    assert [r.purchase_probability for r in scored.collect()] == pytest.approx([0] * 5)
    assert cart_scores.held_out_figures(scored) == {"pairs_in_order": None, "mean_excess": None}
