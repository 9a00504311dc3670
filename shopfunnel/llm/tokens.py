"""Token ids of whole texts from a ``tokenizers`` vocabulary file, with each word encoded once per worker."""

from __future__ import annotations

import hashlib
import itertools
import os
import string
import struct

import numpy as np
from tokenizers import Tokenizer

_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, remembering about ``keep`` words.

    The memory stays with its worker after packing, about 250 bytes a word.  When it is
    full, the half learned first stays: common words are met early, rare ones throughout.

    It fits vocabularies whose pre-tokenizer never joins characters across white
    space and which ignore A-Z case: there a text's ids are its words' ids in a row.
    Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str, keep: int = 400_000):
        # Spark runs a worker on every core already; the tokenizer's own threads only wait for each other
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # no special token may be cut in two
        self.marks = bytes(set(string.punctuation.encode()) - {s[-1] for s in self.specials})
        self.keep = keep
        self.known: dict[bytes, bytes] = {}

    def _encode_words(self, words: dict[bytes, str]) -> None:
        """Remember the ids of words; those of small letters only are encoded as one text and told apart by the tokens that end a word."""
        plain = [w for w, text in words.items() if text.isalpha() and text.islower()] if self.last.any() else []
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(map(words.get, plain))], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(plain):
                data = ids.tobytes()
                self.known.update((w, data[a:b]) for w, a, b in zip(plain, [0, *ends], ends))
        rest = [w for w in words if w not in self.known]
        found = self.tokenizer.encode_batch_fast([words[w] for w in rest], add_special_tokens=False)
        self.known.update((w, struct.pack(f"<{len(e)}I", *e.ids)) for w, e in zip(rest, found, strict=True))

    def _learn(self, words: set[bytes]) -> list[bytes]:
        """Encode new words; returns those that need not be remembered.

        Punctuation that ends a word after a letter a-z is a token of its own, so such a word is put together
        from its stem and its marks.  Only with a stem known before is it likely to come again.
        """
        marked = {w: stem for w in words if len(stem := w.rstrip(self.marks)) < len(w) and stem[-1:].isalpha()}
        parts = words.difference(marked).union(marked.values(), (w[len(stem) :] for w, stem in marked.items()))
        fresh = parts.difference(self.known)
        self._encode_words({w: w.decode("utf-8", "replace") for w in fresh})
        for w, stem in marked.items():
            self.known[w] = self.known[stem] + self.known[w[len(stem) :]]
        return [w for w, stem in marked.items() if stem in fresh]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null and empty texts have none."""
        split = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            split.append((data if any(s in data.lower() for s in self.specials) else data.lower()).split())
        if len(self.known) > self.keep:
            self.known = dict(itertools.islice(self.known.items(), self.keep // 2))
        known = self.known
        passing = self._learn(set().union(*split).difference(known))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in passing:
            del known[word]
        return ids


def encoder_of(definition: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file's content."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
