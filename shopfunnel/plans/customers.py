"""Jobs on users across their sessions: channel credit, carts left behind and crawlers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.operators import audiences as au
from shopfunnel.operators import cart_scores as cs
from shopfunnel.operators import retention as rt
from shopfunnel.operators.events import utc_date
from shopfunnel.operators.funnel import funnel_metrics
from shopfunnel.operators.journeys import channel_attribution as attribute_sales
from shopfunnel.operators.reports import default_period, session_facts
from shopfunnel.plans.concurrent import run_all
from shopfunnel.sources.tables import materialize, read_events, run_dir
from shopfunnel.sources.warehouse import write_csv


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to each channel by first touch, last touch and equal shares over the buyer's sessions."""
    return attribute_sales(session_facts(read_events(spark, data_dir), *default_period()))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts of the period that their owners never bought, with contents and worth."""
    return au.abandoned_carts(read_events(spark, data_dir), *default_period())


def funnels_without(events: DataFrame, crawlers: DataFrame, folder: str) -> None:
    """Write the device funnel over all ``events`` and over those of other users than ``crawlers``, as CSV below ``folder``."""
    shoppers = events.join(crawlers.select("user_pseudo_id"), "user_pseudo_id", "left_anti")
    run_all({
        "all": lambda: write_csv(funnel_metrics(events), f"{folder}/funnel_all", single_file=True),
        "shoppers": lambda: write_csv(funnel_metrics(shoppers), f"{folder}/funnel_without_crawlers", single_file=True),
    })


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that only browse, at volumes no shopper reaches; also writes the device funnel with and without them."""
    events = read_events(spark, data_dir)
    crawlers = materialize(au.crawler_users(events), "crawler_users")
    funnels_without(events, crawlers, run_dir(spark, "crawler_funnels"))
    return crawlers


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry pages lead to a product and a purchase, and which lose visitors at once."""
    return rt.landing_page_performance(read_events(spark, data_dir), *default_period())


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen in the 1, 7 and 28 days up to each date of the period, by device."""
    return rt.active_users(read_events(spark, data_dir), *default_period())


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers of each first week buy again, and what they have spent, week by week."""
    return rt.buyer_cohorts(read_events(spark, data_dir), *default_period())


def learn_cart_scores(carts: DataFrame, folder: str, held_out_from: str) -> DataFrame:
    """Score ``carts`` by a model of those begun before ``held_out_from``; save it and its held-out figures below ``folder``.

    ``PipelineModel.load`` of ``folder``/model gives the model to a later run, which scores new carts with ``score_carts``.
    """
    cs.fit_cart_model(carts.where(utc_date("first_ms") < F.lit(held_out_from).cast("date"))).save(f"{folder}/model")
    scored = cs.score_carts(carts, PipelineModel.load(f"{folder}/model"), held_out_from)
    figures = cs.held_out_figures(scored)
    carts.sparkSession.createDataFrame([tuple(figures.values())], "pairs_in_order double, mean_excess double").write.json(f"{folder}/held_out_figures")
    return scored


def score_carts(spark: SparkSession, data_dir: str, held_out_from: str = "2024-05-03") -> DataFrame:
    """How likely each cart ends in a purchase, from what is known at its first item."""
    carts = materialize(cs.cart_features(read_events(spark, data_dir), *default_period()), "cart_features")
    return learn_cart_scores(carts, run_dir(spark, "score_carts"), held_out_from)
