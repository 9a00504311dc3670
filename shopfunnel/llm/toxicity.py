"""Toxicity scores of documents from subword embeddings trained on labelled rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.labelled import held_out, labelled_sample
from shopfunnel.llm.subwords import SubwordModel, train
from shopfunnel.sources.tables import table_path

TRAINING_ROWS = 8_000
TRAINING_CHARS = 20_000
THRESHOLD = 0.3


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SubwordModel:
    """Train on at most ``rows`` labelled documents of at most ``TRAINING_CHARS`` characters.

    Without labelled rows, or with one class only, every text gets the same score.
    """
    sample = labelled_sample(documents, labels, "toxic", rows, TRAINING_CHARS)
    return train(sample["text"].tolist(), sample["label"].tolist())


def toxicity_score(model: SubwordModel, text: Column | str = "text") -> Column:
    """Probability that a whole text is toxic; null and empty texts get the model's constant."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document's whole text, and whether the row was held out of training."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_toxicity(documents, spark.read.parquet(table_path(data_dir, "labels")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
