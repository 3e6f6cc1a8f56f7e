"""Word-pair counts as sorted hash arrays in a shared folder, memory-mapped by workers.

Words are known by 48-bit hashes.  The counts are spread over shards by ranges of the hash of
the first word of a pair (``pairs``, ``contexts``) or of the word itself (``words``), so every shard
is one sorted array and a lookup is a binary search.  A shard also keeps how many of its
entries occur once, twice, three and four times, from which the discounts follow.
"""

from __future__ import annotations

import numpy as np

from cellweights.llm.hash_files import SortedShards, load_arrays, shard_of
from cellweights.llm.words import mixed


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for every pair of words."""
    return mixed(first * np.uint64(0x9FB21C651E98DF25) + second)


def occurring(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more.

    ``n`` says how many entries occur once to four times.  Without all four, half a count is taken.
    """
    if (n <= 0).any():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.95, 2.95])])


class PairModel:
    """Interpolated modified Kneser-Ney probabilities of a word after another."""

    def __init__(self, folder: str, shards: int):
        self.shards = shards
        self.pairs = SortedShards(folder, "pairs", "counts", shards)
        self.contexts = SortedShards(folder, "contexts", "followers", shards)
        self.words = SortedShards(folder, "words", "counts", shards)
        load = lambda kind, name: load_arrays(folder, kind, name, shards)
        self.pair_discounts = discounts(sum(load("pairs", "occurring")))
        word_occurring, totals = sum(load("words", "occurring")), sum(load("words", "totals"))
        self.word_discounts = discounts(word_occurring)
        #: Tokens and distinct words learned from, and distinct pairs.
        self.tokens, self.distinct, self.distinct_pairs, *kinds = (int(x) for x in totals)
        self.unseen = float(self.word_discounts[1:] @ kinds / max(1, self.distinct_pairs)) if self.distinct else 1.0

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Occurrences of each word and the number of distinct words before it."""
        return self.words.find(words, shard_of(words, self.shards))

    def probabilities(self, before: np.ndarray, words: np.ndarray, preceding: np.ndarray) -> np.ndarray:
        """Of each of ``words`` after the one ``before``; ``preceding`` from :meth:`word_counts`."""
        taken = self.word_discounts[np.minimum(preceding, 3)]
        single = (preceding - taken) / max(1, self.distinct_pairs) + self.unseen / (self.distinct + 1)
        contexts, place = np.unique(before, return_inverse=True)
        followers = self.contexts.find(contexts, shard_of(contexts, self.shards))[place]
        total = np.maximum(followers[:, 0], 1)
        together = self.pairs.find(pair_keys(before, words), shard_of(before, self.shards))
        kept = np.where(followers[:, 0] > 0, followers[:, 1:] @ self.pair_discounts[1:] / total, 1.0)
        return (together - self.pair_discounts[np.minimum(together, 3)]) / total + kept * single
