"""Scores, rules, packing, near copies, licences and BPE on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfunnel.llm import byte_pairs, licences, near_copies, packing, quality_model, quality_rules, toxicity
from shopfunnel.llm.components import connected_components
from shopfunnel.llm.rules import text_statistics

SCHEMA = "doc_id long, text string, source int"
ODD_TEXTS = [None, "", " \n\t ", "word", "é ß 😀 don't  x", "a " * 3000, "same text of six words here", "same text of six words here"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def brute_links(texts: list[str | None]) -> tuple[list[int], list[int]]:
    """Least index reached by links and number of links, comparing all pairs of word shingle sets."""
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 75 * len(a | b)] for a in sets]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min([first[i], *(first[j] for j in own)]) for i, own in enumerate(linked)]
    return first, [max(0, len(own) - 1) for own in linked]


@pytest.mark.parametrize("compared", [near_copies.COMPARED, 16])
def test_near_copies_equal_brute_force(spark, monkeypatch, compared):
    monkeypatch.setattr(near_copies, "COMPARED", compared)
    rng = random.Random(4)
    passage = words(99, 60)
    texts = list(ODD_TEXTS)
    for group in range(6):
        base = words(group, rng.choice([8, 40, 150])) + passage * (group % 2)
        for _ in range(70 if group == 1 else 6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy[rng.randrange(3) :]))
    got = sorted(near_copies.near_copy_components(documents(spark, texts)).collect())
    assert ([r.component_id for r in got], [r.n_links for r in got]) == brute_links(texts)


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.near_copy_components(documents(spark, ["x"]).limit(0)).count() == 0


def test_linked_sets_share_an_index_key():
    rng = np.random.default_rng(1)
    for size in (3, 4, 7, 20, 90, 400):
        for frequent_share in (0, 0.5, 0.9, 1):
            one = np.unique(rng.integers(1, 2**63, size, dtype=np.uint64))
            removed = size - near_copies.least_overlap(size)
            other = np.sort(rng.permutation(one)[removed:])
            common = one[rng.random(len(one)) < frequent_share]
            keys = [near_copies.signatures(s, np.isin(s, common)) for s in (one, other)]
            assert removed == 0 or len(np.intersect1d(*keys)), (size, frequent_share)


def test_connected_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (9, 9), (7, 8), (None, 1)] + [(20 + k, 21 + k) for k in range(40)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7} | {20 + k: 20 for k in range(41)}


def test_packing_covers_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "İstanbul ΟΔΟΣ it's, a. b, <|endoftext|> x", "word " * 5000]
    pieces = packing.pack_documents(documents(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert all(p.length & (p.length - 1) == 0 and p.length <= 4096 and p.doc_tokens == len(want) for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_byte_pairs_equal_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [*ODD_TEXTS, "  x\n\n y  ", "aaaaaaaaaaaaaaaaaaaaaa!!!!!!!!", "\x00 nul"]
    rows = {r.doc_id: r for r in byte_pairs.encode_documents(documents(spark, texts), path).collect()}
    ranks = byte_pairs.BytePairs(open(path, encoding="ascii").read()).ranks
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, text in enumerate(texts):
        assert np.frombuffer(rows[doc].ids, "<u4").tolist() == own.encode_ordinary(text or "")
        assert hashlib.sha256(rows[doc].decoded).digest() == hashlib.sha256((text or "").encode()).digest()


def test_byte_pairs_of_long_unbroken_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pairs = byte_pairs.BytePairs(open(path, encoding="ascii").read())
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(8)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "etaoin", "ab", "a", "的一是不了人我在有他这中大来上国", "éèàüßñ", "สวัสดีครับ"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(300, 5000))) for letters in alphabets for _ in range(4)]
    texts += ["thequickbrownfox" * 300, "=" * 3001, "".join(rng.choices(alphabets[0], k=100_000))]
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)


@pytest.mark.parametrize(("text", "want"), [
    (None, (0, 0, 0, 0, 0, 0)),
    ("a b\n\na b\n#x", (5, 6, 1, 1, 0, 0)),
    ("1 2 3 4 5 6 7 8 " * 2, (16, 16, 0, 0, 16, 0)),
    ("so so so it it is", (6, 12, 0, 0, 0, 3)),
    ("1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 9", (18, 18, 0, 0, 16, 0)),
])
def test_text_statistics(text, want):
    assert text_statistics(text) == want


def test_licences(spark):
    texts = [*ODD_TEXTS, "Some text.\nReleased under the  MIT license.", "licensed under the Apache License, Version 2.0. More", "A license is good."]
    found = {r.doc_id: r.licences for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {8: ["MIT"], 9: ["Apache-2.0"]}


MIT_TEXT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE_HEADER = """# Copyright 2020 Some Author
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_HEADER = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2) Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Some Author.
"""
BSD_NAMES = """
 * Neither the name of Some Company Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_wrapped_licence_texts(spark, ending):
    wanted = [
        (MIT_TEXT, ["MIT"]),
        (" ".join(MIT_TEXT.split()), ["MIT"]),
        (APACHE_HEADER, ["Apache-2.0"]),
        ("                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n", ["Apache-2.0"]),
        (GPL_HEADER.format(";", ";", 2), ["GPL-2.0"]),
        (GPL_HEADER.format(":", ",", 3), ["GPL-3.0"]),
        (BSD_TEXT, ["BSD-2-Clause"]),
        (BSD_TEXT + BSD_NAMES, ["BSD-3-Clause"]),
        (BSD_TEXT + BSD_ADVERTISING + BSD_NAMES, ["BSD-4-Clause"]),
        ("A line without a stop\nReleased under the MIT License\nand one more", ["MIT"]),
        (MIT_TEXT + "\n" + APACHE_HEADER, ["MIT", "Apache-2.0"]),
    ]
    texts = [text.replace("\n", ending) for text, _ in wanted] + ["Released under\n\nthe MIT License", "We released under the MIT License\nnothing"]
    found = {r.doc_id: r.licences for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {i: names for i, (_, names) in enumerate(wanted)}


NOTICES = {
    "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
    "The tools are released under the\n[BSD 3-Clause License](https://example.com/x)": ["BSD-3-Clause"],
    "License: MIT": ["MIT"], "## License\nLicense: Apache 2.0": ["Apache-2.0"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;": ["AGPL-3.0"], "SPDX-License-Identifier: ISC": ["ISC"],
    "-- Licensed under the GNU Lesser General Public\n-- License, version 2.1": ["LGPL-2.1"],
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\n"
    "version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
    "Copyright X\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    BSD_TEXT + BSD_NAMES + BSD_TEXT + BSD_NAMES: ["BSD-3-Clause"],
    BSD_TEXT + BSD_NAMES.replace("Some Company", "A Company of a very long name " * 50): ["BSD-3-Clause"],
    "It is not licensed under the MIT License": None, "Unlicensed under the MIT License": None, "A license: MITRE": None,
}


def test_common_notices(spark):
    found = {r.doc_id: r.licences for r in licences.scan_licences(documents(spark, list(NOTICES))).collect()}
    assert found == {i: names for i, names in enumerate(NOTICES.values()) if names}


def test_every_rule_names_known_sentences():
    known = set(licences.known_sentences().values())
    assert len(licences.known_sentences()) > 500 and all(set(rule) <= known for _, rule in licences.RULES)


def test_longer_licence_rule_wins(spark):
    clauses = ". ".join(licences.SENTENCES[s] for s in ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")) + "."
    assert licences.scan_licences(documents(spark, [clauses])).first().licences == ["BSD-3-Clause"]


def accuracy(spark, folder: str, job, label: str) -> float:
    """Share of held-out labelled documents judged right."""
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in job(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    return float(np.mean([r.predicted == labels[r.doc_id] for r in rows]))


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    assert accuracy(spark, folder, quality_model.scored_documents, "quality") > 0.97
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    pairs = toxicity.scored_documents(spark, folder).where("held_out").join(toxic, "doc_id").select("predicted", "toxic").collect()
    caught = sum(r.predicted and r.toxic for r in pairs)
    assert caught >= 0.55 * sum(r.toxic for r in pairs) and caught >= 0.7 * sum(r.predicted for r in pairs)


def test_rules_reject_labelled_junk_and_keep_good_texts(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet")).where("quality is not null").select("doc_id", "quality")
    judged = quality_rules.judged_documents(spark, str(data_root / "sf0.1")).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] <= 0.1 and kept[1] >= 0.98


def test_text_operators_on_an_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    results = [
        none.select(toxicity.toxicity_score(toxicity.fit_toxicity(none, labels))),
        none.select(quality_rules.quality_verdict(quality_rules.fit_rules(none, labels))),
        byte_pairs.encode_documents(none, ranks),
        licences.scan_licences(none),
    ]
    assert [r.count() for r in results] == [0] * 4


def test_models_without_labels_score_odd_texts(spark):
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_chars long")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    score = rows.select(
        toxicity.toxicity_score(toxicity.fit_toxicity(rows, none)).alias("toxic"),
        quality_model.quality_score(quality_model.fit_quality(rows, none)).alias("quality"),
        quality_rules.quality_verdict(quality_rules.fit_rules(rows, none)).alias("rules"),
    ).collect()
    assert all(0 <= r.toxic <= 1 and 0 <= r.quality <= 1 for r in score)
    assert [r.rules.kept for r in score] == [False] * len(ODD_TEXTS)
