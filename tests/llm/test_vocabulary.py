"""Source divergence, fullest bins and spelling variants against brute force, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfunnel.llm import fullest_bins, source_divergence, spelling_variants

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"
ODD_TEXTS = [None, "", " \n ", "×÷ Élan élan", "x" * 30_000, "Ünter Ünter 😀日本 don't"]


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def documents(spark, texts, sources=(None, "", "a", "b", "c")):
    rng = random.Random(8)
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(sources), "mine", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (len(rows), "lonely", "fr", "a", None, None)], SCHEMA)


def misspelt_texts() -> list[str | None]:
    rng = random.Random(3)
    stems = ["colour", "wandering", "abababab", "étéétés", "banana", "bandana", "anabana", "x" * 3000 + "yz"]
    texts = list(ODD_TEXTS)
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 12)):
            word = rng.choices(stems, range(len(stems), 0, -1))[0]
            if rng.random() < 0.3:
                at = rng.choice([0, 1, len(word) - 1])
                word = word[:at] + rng.choice(["", "a", "b", "ab"]) + word[at + rng.randrange(2) :]
            words.append(rng.choice([word, word.upper()]))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    return texts


def brute_divergence(rows, fewest: int, top: int) -> set[tuple]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = [lowered(t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", r.text or "")]
        uses[r.lang or "", r.source or ""].update(terms)
        docs[r.lang or ""].update(set(terms))
    out = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= fewest]
        own = {s: c for (its, s), c in uses.items() if its == lang}

        def share(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // size for t in kept}

        q, p = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("fewest", [1, 10, 1000])
def test_divergence_equals_brute_force(spark, fewest, monkeypatch):
    monkeypatch.setattr(source_divergence, "_HELD_TERMS", 20)
    docs = documents(spark, misspelt_texts())
    docs = docs.union(docs.where("doc_id % 9 = 0"))
    got = [tuple(r) for r in source_divergence.source_divergence(docs, fewest).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_divergence(docs.collect(), fewest, 10)


def test_shares_are_exact_for_large_counts():
    rng = random.Random(1)
    counts = [rng.randrange(10**13) for _ in range(100)] + [0, 0]
    sizes = [c + 2 + rng.randrange(10**14) for c in counts[:-1]] + [2]
    got = source_divergence.shares(np.array(counts), np.array(sizes))
    assert got.tolist() == [1 + 10**9 * (c + 2) // s for c, s in zip(counts, sizes)]


def brute_variants(rows, fewest: int = 5, times: int = 5) -> set[tuple]:
    counts = Counter()
    for r in rows:
        for word in map(lowered, re.findall("[A-Za-zÀ-ÿ]+", r.text or "")):
            code = zlib.crc32(f"{r.doc_id}:{word}".encode())
            at = code % len(word) if code % 199 == 0 else len(word)
            counts[word[:at] + word[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= fewest}

    def are_near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    near = {w: [o for o in words if are_near(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: o for w, o in best.items() if words[o] >= times * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_HELD_WORDS", 20)
    docs = documents(spark, misspelt_texts())
    want = brute_variants(docs.collect())
    assert any(form for _, form, *_ in want) and any(len(w) > 3000 for w, *_ in want)
    got = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_walk_finds_pairs_below_crowded_nodes(spark):
    rng = random.Random(6)
    words = list({"".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(400)} | {"aé😀", "a😀"})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    got = {tuple(r) for r in spelling_variants.near_words(frame).collect()}
    crossed = frame.join(frame.toDF("near"), F.levenshtein("word", "near") == 1)
    assert len(got) > 1000 and got == {tuple(r) for r in crossed.collect()}


def test_fullest_bins_hold_every_piece_once(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "word " * 5000, *(" ".join(["word"] * rng.randrange(40)) for _ in range(400))]
    docs = spark.createDataFrame([(i % 400, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = fullest_bins.pack_fullest(docs, vocabulary, longest=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((i % 400, start // 64, start, tuple(ids[start : start + 64])) for start in range(0, len(ids), 64))
    assert Counter((p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())) for p in pieces) == want
    assert all(p.length == len(p.ids) // 4 and p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)
    bins = defaultdict(list)
    for p in pieces:
        bins[p.sequence_id].append((p.offset, p.length))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert len(bins) == -(-sum(p.length for p in pieces) // 64)


def test_fullest_combination_equals_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randrange(1, 30) for _ in range(rng.randrange(9))]
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        room = rng.randrange(60)
        chosen = fullest_bins.fullest(room, Counter(items))
        assert chosen <= Counter(items) and sum(chosen.elements()) == max(s for s in sums if s <= room)


def test_empty_tables(spark):
    none = documents(spark, []).where("false")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert source_divergence.source_divergence(none).count() == 0
    assert spelling_variants.spelling_variants(none).count() == 0
    assert fullest_bins.pack_fullest(none, vocabulary).count() == 0
