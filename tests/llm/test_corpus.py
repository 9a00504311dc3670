"""The training corpus's stages on small tables made up for the tests."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_corpus_holds_the_token_ids(spark):
    texts = ["a short text", "word " * 5000]
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame(list(enumerate(texts)), SCHEMA), "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in own)


def test_no_document_called_toxic_stays(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity_score", lambda _: F.col("text").cast("double"))
    docs = spark.createDataFrame([(1, "0.1"), (2, "0.4"), (3, "0.6")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_near_copies_are_dropped_row_by_row(spark):
    text = " ".join(f"word{i}" for i in range(100))
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(1, text), (1, text), (2, text + " more"), (2, other), (2, other), (3, None), (3, None), (4, text), (5, other + " more"), (6, "alone")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(kept.collect(), key=str) == [(1, text), (2, other), (3, None), (6, "alone")]


def test_columns_of_any_name_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "some text", "a", 7), (2, None, None, 8)], SCHEMA + ", row string, document int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_corpus_is_written_in_buckets_of_one_length(spark, tmp_path, monkeypatch):
    texts = ["a short text", None, "word " * 5000, "some more words than before"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", corpus_pipeline.pack)])
    monkeypatch.setattr(corpus_pipeline, "run_dir", lambda *_: str(tmp_path / "out"))
    written = corpus_pipeline.run(spark, str(tmp_path))
    wanted = corpus_pipeline.pack(spark, docs, "")
    columns = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    assert written.dtypes == wanted.dtypes
    assert sorted(written.select(columns).collect()) == sorted(wanted.select(columns).collect())
    buckets = list(Path(tmp_path / "out" / "packing").glob("length=*"))
    assert len(buckets) > 1
    for bucket in buckets:
        assert {len(r.ids) // 4 for r in spark.read.parquet(str(bucket)).collect()} == {int(bucket.name.split("=")[1])}
