"""Licences named in documents, recognised sentence by sentence.

Texts are normalised to letters, digits and stops.  Sentences that open like a known licence
sentence are looked up in the list of all known ones; their identifiers, in the text's order, are
then matched against licence rules, each a sequence of identifiers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.sources.tables import table_path

#: Names by which notices call each licence; the first is its SPDX identifier.
NAMES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC", "ISC License"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
    **{
        f"{short}-{version}": [
            f"{short}-{version}", f"{short}-{version}-only", f"{short}-{version}-or-later", f"{short}v{version.removesuffix('.0')}",
            *(f"GNU {kind}General Public License{between}{number}" for between in (" v", ", version ", " version ") for number in {version, version.removesuffix(".0")}),
        ]
        for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",)))
        for version in versions
    },
}
#: How a notice or a label begins before the licence's name.
NOTICES = [f"{verb} under {the}" for verb in ("licensed", "released", "distributed", "available", "published") for the in ("the ", "")]
LABELS = ["License: ", "SPDX-License-Identifier: "]
_GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}
_GNU_TERMS = "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
_LATER = "Either version {} of the License, or (at your option) any later version"
#: Known sentences of licence texts and headers by identifier; case, punctuation and spacing do not count.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the License)",
    "apache-2-foundation": "The ASF licenses this file to You under the Apache License, Version 2.0 (the License)",
    "apache-2-terms": "You may not use this file except in compliance with the License",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "gpl-free": "This program is free software",
    "lgpl-free": "This library is free software",
    **{f"{short}-terms": _GNU_TERMS.format(name) for short, name in _GNU.items()},
    **{f"later-{v}": _LATER.format(v) for v in ("2", "2.1", "3")},
    **{f"{short}-terms-{v}": f"{_GNU_TERMS.format(name)}, {_LATER.format(v)}" for short, name in _GNU.items() for v in ("2", "2.1", "3")},
    "gpl-2-only": "You can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "May be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Sentences that follow other words without a stop, such as a copyright line or a holder's name; they count wherever they begin.
OPENINGS = ["mit-grant", "isc-grant", "apache-2-header", "bsd-use", "bsd-names"]
#: Licences by the sentences that state them, in order, with no other licence sentence between.
RULES = [
    *((licence, [f"notice-{licence}"]) for licence in NAMES),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    *(("Apache-2.0", [f"apache-2-{part}"]) for part in ("title", "header", "foundation")),
    *(("MPL-2.0", [f"mpl-2-{part}"]) for part in ("title", "header")),
    ("GPL-2.0", ["gpl-2-only"]),
    *(
        (f"{short.upper()}-{version if '.' in version else version + '.0'}", rule)
        for short, version in (("gpl", "2"), ("gpl", "3"), ("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3"))
        for rule in ([f"{short}-{version}-title"], [f"{short}-terms", f"later-{version}"], [f"{short}-terms-{version}"])
    ),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
]
#: A stop, a dash between words, a link's target or an empty line ends a sentence.
_STOPS = r"[.;:!?]+(?=\s|$)|(?<=\S)[ \t]+[-\u2013\u2014]+(?=[ \t])|\]\([^)\s]*\)|\n[^\p{L}\p{N}\n]*(?=\n)"

_LINES = r"\n?"


def _squeezed(sentence: str) -> str:
    """A known sentence as it stands in normalised text, on one line."""
    return re.sub("[^a-z0-9S]+", "", re.sub(r"[.;:!?]+(?=\s)", "S", sentence.lower()))


def _any_of(sentences: list[str]) -> str:
    """A pattern of normalised sentences, longest first, in which a line may end after any word."""
    words = [re.findall("[a-z0-9]+|S", re.sub(r"[.;:!?]+(?=\s)", " S ", s.lower())) for s in sorted(sentences, key=len, reverse=True)]
    return f"(?:{'|'.join(map(_LINES.join, words))})"


def known_sentences() -> dict[str, str]:
    """Identifiers of all known sentences, notices included, by their normalised text."""
    known = {_squeezed(f"{start}{name}"): f"notice-{licence}" for licence, names in NAMES.items() for name in names for start in NOTICES + LABELS}
    return known | {_squeezed(s): name for name, s in SENTENCES.items()}


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order.

    A sentence begins and ends at a stop before white space, an empty line or any
    line break, and may run over several lines of its paragraph.  ``OPENINGS`` may
    begin anywhere, and ``NOTICES`` also after "is" or "are".
    """
    # Lower-case text has no capitals, so S can mark stops and empty lines.
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _STOPS, "S"), r"[^a-z0-9S\n]+", "")
    names = _any_of([n for own in NAMES.values() for n in own])
    openings = _any_of([SENTENCES[s] for s in OPENINGS])
    # A clause's number may stand before it.
    notices = rf"{_any_of(NOTICES)}\n?{names}"
    whole = rf"(?<![a-z0-9])[0-9]{{0,2}}(?:{_any_of(list(SENTENCES.values()))}|{_any_of(LABELS)}\n?{names}|{notices})"
    found = F.regexp_extract_all(plain, F.lit(rf"(?:{whole}|{openings}|(?<=is|are)\n?{notices})(?![a-z0-9])"), F.lit(0))
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])
    bare = F.transform(found, lambda s: F.regexp_replace(s, r"^[0-9]+|\n", ""))
    return F.transform(bare, lambda s: F.try_element_at(known, s))


def licences_of(sentences: Column) -> Column:
    """Licences whose rule the identifiers contain, without those that are part of a longer matching rule."""

    def marked(names: list[str]) -> str:
        return "".join(f"<{name}>" for name in names)

    sequence = F.array_join(F.transform(sentences, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    found = []
    for licence, rule in RULES:
        wider = [r for other, r in RULES if other != licence and r[: len(rule)] == rule and len(r) > len(rule)]
        rest = sequence
        for longer in wider:
            rest = F.replace(rest, F.lit(marked(longer)), F.lit("|"))
        found.append(F.when(rest.contains(marked(rule)), F.lit(licence)))
    return F.array_compact(F.array_distinct(F.array(*found)))


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, sentences, licences)`` of each document that has a known licence sentence.

    Whole texts are read.  Null and empty texts have none and give no row; repeated
    rows give a row each; other columns are ignored.  ``licences`` is empty when the
    sentences found state none in full.
    """
    found = documents.select(F.col(id_column).alias("doc_id"), licence_sentences(F.col(text_column)).alias("sentences"))
    return found.where(F.size("sentences") > 0).select("doc_id", "sentences", licences_of(F.col("sentences")).alias("licences"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that names a licence, with the licences and the sentences that do."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
