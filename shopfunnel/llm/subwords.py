"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every character n-gram of a word, with the word's borders marked, owns one row of
an embedding table; a text is the mean of its n-grams' rows and a two-class softmax
reads that mean.  Table and softmax are trained together.  A misspelt word shares
most n-grams with the known one, so it scores like it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAM_SIZES = (3, 4, 5)
_CHUNK = 1 << 20
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def subwords(text: str | None, bits: int):
    """Yield ``(bucket of each n-gram, whether it lies in one word)`` for a lower-cased text, piece by piece.

    White space on either end stands for a word's border; n-grams with white space
    inside are marked False.  Pieces overlap so that each n-gram comes exactly once.
    """
    lowered = (text or "").lower()
    reach = max(GRAM_SIZES) - 1
    padded = " " + lowered + " "
    for begin in range(0, len(padded), _CHUNK):
        codes = np.frombuffer(padded[begin : begin + _CHUNK + reach].encode("utf-32-le", "surrogatepass"), np.uint32)
        space = codes <= 32
        codes = np.where(space, np.uint32(32), codes)
        inside = ~space
        hashed, whole = codes, np.ones(len(codes), bool)
        for size in range(2, max(GRAM_SIZES) + 1):
            if len(codes) < size:
                break
            hashed = hashed[:-1] * _STEP + codes[size - 1 :]
            whole = whole[:-1] & inside[size - 2 : -1] if size > 2 else whole[:-1]
            if size in GRAM_SIZES:
                yield ((hashed * _SPREAD) >> np.uint32(32 - bits))[:_CHUNK], whole[:_CHUNK]


@dataclass
class SubwordModel:
    """What the softmax makes of each bucket: its share in the log-odds of class 1, and the constant."""

    bits: int
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of class 1; a text without words has the constant's."""
        total, grams = 0.0, 0
        for buckets, whole in subwords(text, self.bits):
            total += float(np.dot(self.weights[buckets], whole))
            grams += int(np.count_nonzero(whole))
        logit = self.bias + (total / grams if grams else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def bag(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and each one's share of its n-grams."""
    found = [buckets[whole] for buckets, whole in subwords(text, bits)]
    buckets, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint32), np.empty(0))
    return buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)


def _bags(texts: list[str | None], bits: int, fewest_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bags one after another, where each begins, and which buckets ``fewest_texts`` texts have; others are left out.

    Two large arrays hold all bags: unlike many small ones, they go back to the system after training.
    """
    most = sum(min(len(GRAM_SIZES) * (len((text or "").lower()) + 2), 1 << bits) for text in texts)
    buckets, shares = np.empty(most, np.int32), np.empty(most, np.float32)
    spread_over = np.zeros(1 << bits, np.int32)
    begins = np.zeros(len(texts) + 1, np.int64)
    for n, text in enumerate(texts):
        own, share = bag(text, bits)
        begins[n + 1] = begins[n] + len(own)
        buckets[begins[n] : begins[n + 1]], shares[begins[n] : begins[n + 1]] = own, share
        spread_over[own] += 1
    common = spread_over >= fewest_texts
    end = 0
    for n in range(len(texts)):
        own, share = buckets[begins[n] : begins[n + 1]], shares[begins[n] : begins[n + 1]]
        kept = common[own]
        own, share = own[kept], share[kept]
        begins[n], begin = end, end
        end += len(own)
        buckets[begin:end], shares[begin:end] = own, share
    begins[-1] = end
    return buckets[:end], shares[:end], begins, common


def train(
    texts: list[str | None],
    labels: list[int],
    bits: int = 17,
    width: int = 8,
    fewest_texts: int = 3,
    epochs: int = 10,
    fewest_steps: int = 600,
    batch: int = 128,
    rate: float = 0.03,
    seed: int = 11,
) -> SubwordModel:
    """Fit embeddings and softmax by Adam on mean-pooled bags; one class alone gives a constant model.

    N-grams found in fewer than ``fewest_texts`` training texts keep a zero vector: they
    only help to recognise single training texts.  Small samples get more epochs, so
    that ``fewest_steps`` updates are made.
    """
    truth = np.asarray(labels, np.int64)
    if len(truth) == 0 or truth.min() == truth.max():
        constant = 0.0 if len(truth) == 0 else float(np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5)))
        return SubwordModel(bits, np.zeros(1 << bits, np.float32), constant)
    rng = np.random.default_rng(seed)
    all_buckets, all_shares, begins, common = _bags(texts, bits, fewest_texts)
    table = rng.normal(0, 0.1, (1 << bits, width)).astype(np.float32) * common[:, None]
    softmax = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias = np.log(np.bincount(truth, minlength=2) / len(truth)).astype(np.float32)
    params = [table, softmax, bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    steps_each = -(-len(truth) // batch)
    epochs = max(epochs, -(-fewest_steps // steps_each))
    step, steps = 0, epochs * steps_each
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            sizes = begins[rows + 1] - begins[rows]
            buckets = np.concatenate([all_buckets[begins[r] : begins[r + 1]] for r in rows])
            shares = np.concatenate([all_shares[begins[r] : begins[r + 1]] for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            pooled = np.stack([np.bincount(owner, shares * table[buckets, k], len(rows)) for k in range(width)], 1)
            logits = pooled @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(len(rows)), truth[rows]] -= 1
            odds /= len(rows)
            back = odds @ softmax.T
            spread = np.stack([np.bincount(buckets, shares * back[owner, k], 1 << bits) for k in range(width)], 1)
            step += 1
            pace = rate * (1 - 0.95 * step / steps)
            for p, g, m, v in zip(params, (spread, pooled.T @ odds, odds.sum(0)), means, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    lean = softmax[:, 1] - softmax[:, 0]
    return SubwordModel(bits, (table @ lean).astype(np.float32), float(bias[1] - bias[0]))
