"""A word encoder with little memory gives the same ids."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from shopfunnel.llm.packing import word_vocabulary
from shopfunnel.llm.tokens import WordEncoder


def test_memory_is_bounded_and_ids_stay():
    definition = Path(word_vocabulary()).read_text(encoding="utf-8")
    texts = [f"the common, words. and rare{n} ones{n * n}." for n in range(200)]
    small, large = WordEncoder(definition, keep=40), WordEncoder(definition)
    assert [small.encode([t])[0] for t in texts] == large.encode(texts)
    assert len(small.known) < 60 < len(large.known) and b"common," in small.known
    assert WordEncoder(definition).keep <= 500_000


def test_words_with_marks_are_put_together_from_known_parts():
    # made up for the test: marks, capitals, accents and special tokens in odd places
    texts = ["a rare*** word&&, It's x<|endoftext|>. FOO<|ENDOFTEXT|>!!", "don't', 'tis' é, à'. İİ, ß! \"q.\" a-b-c; 3.5.", "", None]
    encoder = WordEncoder(Path(word_vocabulary()).read_text(encoding="utf-8"))
    expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    assert b"rare" in encoder.known and b"rare***" not in encoder.known
