"""Packing documents into as few token sequences as possible by minimum bin slack.

Documents are never cut unless they exceed a sequence.  How many pieces there are of each length
is all that the choice of bins needs, so it is made on at most one number per length, whatever the
corpus size; pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfunnel.llm.packing import word_vocabulary
from shopfunnel.llm.tokens import encoder_of
from shopfunnel.sources.tables import materialize, table_path

LONGEST = 2048
END_OF_TEXT = 0
_TEXTS_AT_ONCE = 500


def fullest(room: int, left: dict[int, int]) -> Counter:
    """The lengths, taken from ``left`` (how many there are of each), that fill ``room`` best.

    Bit ``s`` of a set of sums tells whether ``s`` can be reached.  Longest lengths come first, so
    short ones are kept for bins that need them.
    """
    within = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        copies, part = min(left[length], room // length), 1
        while copies:
            part = min(part, copies)
            steps.append((length, part, sums))
            sums |= sums << length * part & within
            copies -= part
            part *= 2
        if sums >> room:
            break
    target, chosen = sums.bit_length() - 1, Counter()
    for length, part, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] += part
            target -= length * part
    return chosen


def fill_bins(lengths: dict[int, int], longest: int = LONGEST) -> pd.DataFrame:
    """Bins for ``lengths`` (how many pieces there are of each length): each row places ``copies``
    pieces of one length in each of several equal bins.

    Pieces number ``first`` and on of that length go to bins ``bin`` and on, ``copies`` to a bin, from
    ``offset`` on.  Every bin starts with the longest piece left and takes the combination that leaves
    the least slack; a combination is used as often as its pieces last.
    """
    left = {n: c for n, c in lengths.items() if c}
    used: Counter = Counter()
    rows, bins = [], 0
    while left:
        largest = max(left)
        rest = left | {largest: left[largest] - 1}
        chosen = fullest(longest - largest, {n: c for n, c in rest.items() if c})
        chosen[largest] += 1
        times = min(left[n] // c for n, c in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], copies, bins, offset))
            used[length] += times * copies
            offset += length * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "bin", "offset"]).astype("int64")


def _ordered(length: pd.Series, number: pd.Series) -> np.ndarray:
    """One sortable number for a length and a piece's number, which stays below 2^48."""
    return (length.to_numpy() << 48) + number.to_numpy()


def cut_documents(documents: DataFrame, vocabulary: str, longest: int, end_id: int) -> DataFrame:
    """Token pieces of ``(doc_id, text)``, each with its task's number and its place among that task's pieces of its length."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        places = [0] * (longest + 1)
        for batch in batches:
            for begin in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[begin : begin + _TEXTS_AT_ONCE]
                rows = []
                for doc, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, longest)):
                        own = ids[4 * start : 4 * (start + longest)]
                        length = len(own) // 4
                        rows.append((doc, piece, start, length, own, places[length]))
                        places[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "place"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    cut = documents.mapInPandas(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary, place long")
    return cut.withColumn("ids_crc32", F.crc32("ids")).withColumn("task", F.spark_partition_id())


def pack_fullest(
    documents: DataFrame,
    vocabulary: str,
    longest: int = LONGEST,
    end_id: int = END_OF_TEXT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: its document, place, length, token ids, and its sequence and offset there.

    ``vocabulary`` is the path of a ``tokenizers`` file.  Each document's ids are followed by
    ``end_id``; a null or empty text is that id alone.  Documents longer than ``longest`` are cut into
    pieces of that length and a rest.  ``ids`` holds little-endian unsigned 32-bit integers, ``ids_crc32``
    their checksum.  Repeated document ids are packed as separate documents; other columns are ignored;
    an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = materialize(cut_documents(texts, vocabulary, longest, end_id), "bin_pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    runs = materialize(runs.withColumn("earlier", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "bin_runs")
    # one row per length, so at most as many as a sequence has tokens
    lengths = {r["length"]: r["pieces"] for r in runs.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    bins = fill_bins(lengths, longest).sort_values(["length", "first"])
    starts = _ordered(bins["length"], bins["first"])

    @F.pandas_udf("sequence_id long, offset long")
    def position(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = bins.iloc[np.searchsorted(starts, _ordered(length, number), "right") - 1].reset_index(drop=True)
        nth, copy = np.divmod(number - row["first"], row["copies"])
        return pd.DataFrame({"sequence_id": row["bin"] + nth, "offset": row["offset"] + copy * length})

    placed = pieces.join(runs, ["task", "length"]).withColumn("position", position("length", F.col("earlier") + F.col("place")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "position.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into as few sequences of at most 2048 tokens as found."""
    return pack_fullest(spark.read.parquet(table_path(data_dir, "documents")), word_vocabulary()).drop("ids")
