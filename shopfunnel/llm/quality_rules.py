"""Quality rules: fixed limits on length and repetition, then an isolation forest on rule statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.isolation import IsolationForest, fit_forest
from shopfunnel.llm.labelled import labelled_sample
from shopfunnel.llm.rules import STATISTICS, text_statistics
from shopfunnel.sources.tables import table_path

TRAINING_ROWS = 8_000
TRAINING_CHARS = 20_000
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Share of accepted training documents that the forest's threshold may reject.
FALSE_REJECTS = 0.005
#: Rejected documents in the forest's sample for each accepted one: outliers must stay rare.
OUTLIERS = 0.02


def forest_features(statistics: np.ndarray) -> np.ndarray:
    """Characters a word, symbols a character and stutters a word: the forest's view of ``STATISTICS``.

    Length, repeated lines and passages have limits of their own or none; honest
    documents vary in them so much that the forest would call some of these anomalous.
    """
    words, chars = np.maximum(statistics[:, 0], 1), np.maximum(statistics[:, 1], 1)
    return np.stack([statistics[:, 1] / words, statistics[:, 2] / chars, statistics[:, 5] / words], 1)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Which rows have too few words or too many in repeated passages."""
    words, repeated = statistics[:, 0], statistics[:, 4]
    return (words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


@dataclass
class QualityRules:
    """The forest and the anomaly score above which a document goes."""

    forest: IsolationForest
    threshold: float

    def judge(self, texts: pd.Series) -> pd.DataFrame:
        """Statistics and verdicts of whole texts."""
        statistics = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
        failed = base_failed(statistics)
        anomaly = self.forest.score(forest_features(statistics))
        out = pd.DataFrame(statistics, columns=STATISTICS)
        return out.assign(base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= self.threshold))


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityRules:
    """Grow the forest and set its threshold on at most ``rows`` labelled documents.

    The threshold rejects ``FALSE_REJECTS`` of the accepted training documents.
    Without accepted ones only the fixed limits reject.
    """
    sample = labelled_sample(documents, labels, "quality", rows, TRAINING_CHARS)
    statistics = np.array([text_statistics(t) for t in sample["text"]], np.int64).reshape(-1, len(STATISTICS))
    usable = ~base_failed(statistics)
    features, good = forest_features(statistics)[usable], sample["label"].to_numpy(int)[usable] == 1
    outliers = features[~good][: int(np.ceil(OUTLIERS * good.sum()))]
    forest = fit_forest(np.concatenate([features[good], outliers]))
    scores = forest.score(features[good])
    return QualityRules(forest, float(np.quantile(scores, 1 - FALSE_REJECTS)) if len(scores) else 1.0)


_VERDICT = ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, anomaly double, kept boolean"


def quality_verdict(rules: QualityRules, text: Column | str = "text") -> Column:
    """A struct of the text's statistics and verdict; null and empty texts have no words and fail."""

    @F.pandas_udf(_VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield rules.judge(texts)

    return judge(text)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the verdict on every document's whole text."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    rules = fit_rules(documents, spark.read.parquet(table_path(data_dir, "labels")))
    judged = documents.select("doc_id", quality_verdict(rules).alias("verdict"))
    return judged.select("doc_id", *(f"verdict.{c}" for c in (*STATISTICS, "base_failed", "kept", "anomaly")))
