"""Words one edit apart, found by walking a trie of all words against itself, and the form that each variant belongs to.

A state of the walk is two trie nodes whose prefixes are one edit apart.  Every level joins both
nodes with the edge table on the next letter.  States stand for prefixes, not words, so no node has
more of them than its length and the alphabet allow, however many words pass through it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.sources.tables import materialize, table_path

SHORTEST = 6
FEWEST = 5
TIMES = 5
SLIP_EVERY = 199
#: In Latin-1, letters A-Z in lower case; all but a-z and the codes from C0 on separate words.
_LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_HELD_WORDS = 500_000
#: Node pairs with at most this many word pairs below them are compared word by word.
_FEW_PAIRS = 16


def _utf8(word: bytes) -> bytes:
    return word if word.isascii() else word.decode("latin-1").encode()


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each word of at least ``SHORTEST`` letters of ``(doc_id, text)``, in parts that add up.

    Where the CRC-32 of ``<doc_id>:<word>`` is a multiple of ``SLIP_EVERY`` the word loses the letter that
    the checksum points at, in all its places in the document.
    """
    found: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})

    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            start = zlib.crc32(f"{doc}:".encode())
            for word, n in Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split()).items():
                if len(word) >= SHORTEST:
                    code = zlib.crc32(_utf8(word), start)
                    if code % SLIP_EVERY == 0:
                        slip = code % len(word)
                        word = word[:slip] + word[slip + 1 :]
                        if len(word) < SHORTEST:
                            continue
                    found[word] += n
            if len(found) > _HELD_WORDS:
                yield rows()
                found.clear()
    if found:
        yield rows()


def word_trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges ``(parent, letter, node, words)`` of the trie of ``word``, and the words below each node.

    A node is the hash of its prefix.  Words end in an edge of their own, with the letter ``''``.
    ``words`` counts the words below.
    """
    spelled = words.withColumn("letters", F.concat(F.split("word", ""), F.array(F.lit(""))))
    steps = F.transform(
        F.sequence(F.lit(1), F.size("letters")),
        lambda i: F.struct(
            F.xxhash64(F.substring("word", F.lit(1), i - 1), F.lit(False)).alias("parent"),
            F.element_at("letters", i).alias("letter"),
            F.xxhash64(F.substring("word", F.lit(1), i), i == F.size("letters")).alias("node"),
        ),
    )
    below = spelled.select(F.xxhash64("word").alias("id"), F.inline(steps))
    edges = below.groupBy("parent", "letter", "node").agg(F.count("*").alias("words"))
    return materialize(edges, "trie_edges"), materialize(below.select("node", "id"), "trie_words")


def _first_states(edges: DataFrame) -> DataFrame:
    """Node pairs just after their one edit: a letter replaced, or one more on the left than on the right."""
    left = edges.where("letter <> ''").select("parent", *[F.col(c).alias(f"left_{c}") for c in ("letter", "node", "words")])
    right = edges.where("letter <> ''").select("parent", *[F.col(c).alias(f"right_{c}") for c in ("letter", "node", "words")])
    replaced = left.join(right, "parent").where("left_letter < right_letter")
    around = edges.groupBy("parent").agg(F.sum("words").alias("right_words"))
    # where all words go on with the same letter, the edit can as well be made further on
    inserted = left.join(around, "parent").where("left_words < right_words").withColumn("right_node", F.col("parent"))
    columns = ["left_node", "left_words", "right_node", "right_words"]
    return replaced.select(columns).union(inserted.select(columns))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near)`` of the distinct ``word`` values that one inserted, deleted or replaced code point tells apart, both ways round.

    The walk takes one level per letter and ends when every state has few words below it, which are
    then compared in full.  So its length is that of the longest stretch that many words share after an edit.
    """
    edges, below = word_trie(words)
    left = edges.select(F.col("parent").alias("left"), "letter", F.col("node").alias("left_node"), F.col("words").alias("left_words"))
    right = edges.select(F.col("parent").alias("right"), "letter", F.col("node").alias("right_node"), F.col("words").alias("right_words"))
    few = F.col("left_words") * F.col("right_words") <= _FEW_PAIRS
    states = materialize(_first_states(edges), "trie_states")
    ends = []
    while not states.isEmpty():
        ends.append(states.where(few).select("left_node", "right_node"))
        open_states = states.where(~few).select(F.col("left_node").alias("left"), F.col("right_node").alias("right"))
        following = open_states.join(left, "left").join(right, ["right", "letter"])
        states = materialize(following.select("left_node", "left_words", "right_node", "right_words"), "trie_states")
    ids = words.select("word", F.xxhash64("word").alias("id"))
    if not ends:
        return ids.select("word", F.col("word").alias("near")).limit(0)
    pairs = ends[0]
    for more in ends[1:]:
        pairs = pairs.union(more)
    one, other = below.toDF("left_node", "one"), below.toDF("right_node", "other")
    pairs = pairs.join(one, "left_node").join(other, "right_node").select("one", "other").distinct()
    spelled = pairs.join(ids.toDF("word", "one"), "one").join(ids.toDF("near", "other"), "other")
    apart = spelled.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    return apart.union(apart.select("near", "word")).distinct()


def spelling_variants(documents: DataFrame, fewest: int = FEWEST, times: int = TIMES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``fewest`` occurrences.

    ``form`` is the most frequent word one edit away (of equals the first in code-point order) if it is at
    least ``times`` as frequent, else null; ``root`` is where following forms ends.  Null texts hold no
    words; every row is a document, repeated ones too; other columns are ignored; an empty table gives an
    empty result.
    """
    counted = documents.select("doc_id", "text").mapInPandas(count_words, "word string, n long")
    words = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest), "variant_words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    grouped = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    is_form = F.col("form_n") >= times * F.col("n")
    grouped = grouped.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    grouped = materialize(grouped, "variant_forms")
    return grouped.join(_roots(grouped), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(grouped: DataFrame) -> DataFrame:
    """``(word, root)``: each round doubles the number of forms followed; every form is more frequent, so chains are short."""
    roots = grouped.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "variant_roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def grouped_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of all documents' words."""
    return spelling_variants(spark.read.parquet(table_path(data_dir, "documents")))
