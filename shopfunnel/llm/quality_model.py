"""Quality scores of documents from a factorisation machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm.factorisation import FactorisationMachine, Features, train
from shopfunnel.llm.labelled import held_out, labelled_sample
from shopfunnel.llm.rules import text_statistics
from shopfunnel.llm.text import utf8, word_hashes
from shopfunnel.sources.tables import table_path

TRAINING_ROWS = 8_000
TRAINING_CHARS = 20_000
THRESHOLD = 0.7
WORD_BITS = 15
#: Dense features after the words: see ``_structure``.
STRUCTURE = 9
SIZE = (1 << WORD_BITS) + STRUCTURE
_SCORED_AT_ONCE = 500


def _structure(text: str | None, length: float | None) -> list[float]:
    """Structure statistics as shares, and the length that the table records, all of about unit size."""
    text = text or ""
    words, chars, symbols, lines, repeated, _ = text_statistics(text)
    sample = max(1, words)
    shouted = sum(map(text.count, "EANIRT")) / max(1, sum(map(text.lower().count, "eanirt")))
    recorded = float(length) if length is not None and length == length and length > 0 else 0.0
    return [
        1.0,
        np.log1p(words) / 8,
        chars / sample / 8,
        min(1.0, 4 * symbols / max(1, chars)),
        min(1.0, 10 * lines / sample),
        repeated / sample,
        shouted,
        min(1.0, 4 * (text.count("!") + text.count("?")) / sample),
        np.log1p(recorded) / 12,
    ]


def features(texts: list[str | None], lengths: list[float | None]) -> Features:
    """Whole texts as rows: hashed words by their share (unit length), then structure and metadata."""
    owner, index, value = [], [], []
    for row, (text, length) in enumerate(zip(texts, lengths, strict=True)):
        words, counts = np.unique(word_hashes(utf8(text)) >> np.uint64(64 - WORD_BITS), return_counts=True)
        own = np.concatenate([counts / np.sqrt((counts.astype(float) ** 2).sum() or 1.0), _structure(text, length)])
        owner.append(np.full(len(own), row))
        index.append(np.concatenate([words.astype(np.int64), np.arange(SIZE - STRUCTURE, SIZE)]))
        value.append(own)
    if not owner:
        return Features(np.empty(0, int), np.empty(0, int), np.empty(0), 0)
    return Features(np.concatenate(owner), np.concatenate(index), np.concatenate(value), len(texts))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Train on at most ``rows`` labelled documents of at most ``TRAINING_CHARS`` characters."""
    sample = labelled_sample(documents, labels, "quality", rows, TRAINING_CHARS, ("text", "n_chars"))
    return train(features(sample["text"].tolist(), sample["n_chars"].tolist()), sample["label"].to_numpy(float), SIZE)


def quality_score(model: FactorisationMachine, text: Column | str = "text", length: Column | str = "n_chars") -> Column:
    """Probability that a whole text is of good quality; null and empty texts are scored on their missing structure."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            parts = [
                model.score(features(texts.iloc[k : k + _SCORED_AT_ONCE].tolist(), lengths.iloc[k : k + _SCORED_AT_ONCE].tolist()))
                for k in range(0, len(texts), _SCORED_AT_ONCE)
            ]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(text, length)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document's whole text, and whether the row was held out of training."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_quality(documents, spark.read.parquet(table_path(data_dir, "labels")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
