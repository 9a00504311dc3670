"""Packing token sequences without crossing documents: power-of-two pieces, one length per bucket.

A document of L tokens is cut into pieces of the longest allowed length and then
into the powers of two that make up the rest, so every piece fills its sequence
exactly and sequences of equal length form the training buckets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfunnel.llm.tokens import encoder_of
from shopfunnel.sources.tables import table_path

LONGEST = 4096
END_OF_TEXT = 2
_TEXTS_AT_ONCE = 500


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    longest: int = LONGEST,
    end_id: int = END_OF_TEXT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: its document, place, length, token ids and sequence.

    ``vocabulary`` is the path of a ``tokenizers`` file.  Each document's ids are
    followed by ``end_id``; a null or empty text is that id alone.  ``ids`` holds
    little-endian unsigned 32-bit integers.  Each piece is a sequence of its own
    (``offset`` 0, no padding).  Repeated document ids are packed as separate
    documents; other columns are ignored; an empty table gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for begin in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[begin : begin + _TEXTS_AT_ONCE]
                rows = []
                for doc, ids in zip(part["id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids += end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(
        pieces, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"
    ).select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces in one folder per sequence length, ready for batches of equal length."""
    pieces.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Pieces that ``write_buckets`` wrote, with the columns of ``schema`` in its order."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def word_vocabulary() -> str:
    """The word BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into power-of-two sequences of at most 4096 tokens."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return digest(pack_documents(documents, word_vocabulary()))
