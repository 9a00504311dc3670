"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task.

Texts are cut into pieces by the vocabulary's pattern.  Each piece new to the worker
becomes rows of one token a position.  A recursive query joins neighbouring tokens
with the merge table and contracts, in every piece at once, the leftmost pair of least
rank, until no piece has a pair left.  Decoding joins ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.sources.tables import table_path

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers.
KEPT = 600_000
_TEXTS_AT_ONCE = 400
#: Bytes of a long piece that are merged on their own, before the overlap with the next ones.
SPAN = 256

MERGE_SQL = """
WITH RECURSIVE merging AS (
  SELECT piece, place, token, true AS open FROM pieces
  UNION ALL
  (WITH neighbours AS MATERIALIZED (
     SELECT piece, place, token, lead(token) OVER run AS after, lag(place) OVER run AS before
     FROM merging WHERE open WINDOW run AS (PARTITION BY piece ORDER BY place)
   ), best AS (
     SELECT piece, min(merged::BIGINT * 4294967296 + place) AS best
     FROM neighbours JOIN merges ON one = token AND other = after GROUP BY piece
   )
   SELECT piece, place, CASE WHEN place = best % 4294967296 THEN (best // 4294967296)::INT ELSE token END, best IS NOT NULL
   FROM neighbours LEFT JOIN best USING (piece)
   WHERE (before = best % 4294967296) IS NOT TRUE)
)
SELECT piece, list(token ORDER BY place) AS ids FROM merging WHERE NOT open GROUP BY piece
"""
#: Bytes are aggregated as the characters of the same numbers.
DECODE_SQL = """
SELECT text, string_agg(letters, '' ORDER BY place) FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


class BytePairs:
    """A vocabulary's tables in an in-process database, and the ids of the pieces met so far."""

    def __init__(self, ranks: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.spilled = tempfile.TemporaryDirectory(prefix="merges-")
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": self.spilled.name})
        merges = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        one, other, merged = (pa.array(column, pa.int32()) for column in zip(*merges, strict=True))
        self._table("merges", one=one, other=other, merged=merged)
        self._table("vocabulary", token=pa.array(self.ranks.values(), pa.int32()), letters=pa.array([token.decode("latin-1") for token in self.ranks]))
        self.bytes_of = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.size_of = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.size_of[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; one that is a token itself is that token."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        for piece, raw in zip(pieces, data, strict=True):
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
        rest = [(piece, raw) for piece, raw in zip(pieces, data, strict=True) if raw not in self.ranks]
        if not rest:
            return
        for (piece, _), ids in zip(rest, self._encoded([raw for _, raw in rest]), strict=True):
            self.known[piece] = ids.tobytes()

    def _encoded(self, data: list[bytes], span: int = SPAN) -> list[np.ndarray]:
        """Ids of byte strings.  Long ones are merged in overlapping parts, with longer parts where two of them share no token."""
        overlap = span // 4
        parts = [[raw[k : k + span + overlap] for k in range(0, max(1, len(raw) - overlap), span)] for raw in data]
        merged = iter(self._merged([part for own in parts for part in own]))
        found = [self._joined([next(merged) for _ in own], span) for own in parts]
        rest = [k for k, ids in enumerate(found) if ids is None]
        if rest:
            for k, ids in zip(rest, self._encoded([data[k] for k in rest], 4 * span), strict=True):
                found[k] = ids
        return found

    def _joined(self, parts: list[np.ndarray], span: int) -> np.ndarray | None:
        """Ids of the whole from those of its parts; none if two neighbours share no token.

        Ids are the whole's exactly when every two neighbours among them are the ids of
        their own bytes.  Changing parts at a token of both keeps all neighbours.
        """
        if len(parts) == 1:
            return parts[0]
        taken, ids, first = [], parts[0], 0
        ends = np.cumsum(self.size_of[ids])
        for k, after in enumerate(parts[1:], 1):
            own = k * span + np.cumsum(self.size_of[after])
            _, i, j = np.intersect1d(ends, own, assume_unique=True, return_indices=True)
            same = np.flatnonzero(ids[i] == after[j])
            if not len(same):
                return None
            at = same[len(same) // 2]
            taken.append(ids[first : i[at] + 1])
            ids, ends, first = after, own, j[at] + 1
        return np.concatenate([*taken, ids[first:]])

    def _merged(self, data: list[bytes]) -> list[np.ndarray]:
        """Ids of byte strings after all merges."""
        sizes = np.array([len(raw) for raw in data])
        tokens = self.bytes_of[np.frombuffer(b"".join(data), np.uint8)]
        places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._table("pieces", piece=pa.array(np.repeat(np.arange(len(data)), sizes)), place=pa.array(places), token=pa.array(tokens))
        found = self.db.sql(MERGE_SQL).to_arrow_table()
        ids = found["ids"].combine_chunks()
        flat, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        out: list[np.ndarray] = [flat[:0]] * len(data)
        for piece, a, b in zip(found["piece"].to_pylist(), edges[:-1], edges[1:], strict=True):
            out[piece] = flat[a:b]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        split = [self.split(text or "") for text in texts]
        if len(self.known) > KEPT:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        tokens = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        self._table("ids", text=pa.array(np.repeat(np.arange(len(encoded)), sizes)), place=pa.array(np.arange(len(tokens))), token=pa.array(tokens))
        out = [b""] * len(encoded)
        for text, letters in self.db.execute(DECODE_SQL).fetchall():
            out[text] = letters.encode("latin-1")
        return out


_WORKERS: dict[str, BytePairs] = {}


def byte_pairs_of(ranks: str) -> BytePairs:
    """This worker's tables for a rank file's content."""
    key = hashlib.sha256(ranks.encode()).hexdigest()
    if key not in _WORKERS:
        _WORKERS[key] = BytePairs(ranks)
    return _WORKERS[key]


def encode_documents(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: each whole text's token ids and the bytes they decode to.

    ``ranks`` is the path of a rank file.  ``ids`` are little-endian unsigned 32-bit
    integers.  Null and empty texts have no ids.  Repeated rows give a row each; other
    columns are ignored.
    """
    with open(ranks, encoding="ascii") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs_of(content.value)
        for batch in batches:
            for begin in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[begin : begin + _TEXTS_AT_ONCE]
                ids = pairs.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": pairs.decode(ids)})

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(encoded, f"doc_id {kind}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(table_path(data_dir, "documents")), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
