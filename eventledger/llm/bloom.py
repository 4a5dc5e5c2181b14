"""A size-bounded Bloom filter for prefiltering rows within a task before an exact join."""

from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21

_WORDS_PER_HASH = 4
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each hash sets three bits in a single 64-bit word.

    Size is capped at ``MAX_WORDS`` words (16 MB). Beyond that, additional hashes increase the false positive rate but
    never cause false negatives.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._words = words

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Self:
        """Build a filter from a column of uniform hashes. Spark aggregates the bits; only the words are collected."""
        num_words = min(1 << (rows.count() * _WORDS_PER_HASH).bit_length(), MAX_WORDS)
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_index = F.expr(
            f"shiftright({column}, {_WORD_SHIFT}) & {num_words - 1}"
        ).alias("place")
        nonzero_words = (
            rows.groupBy(word_index)
            .agg(F.expr(f"bit_or({bitmask_expr}) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask: true if a hash may be present, false if it is definitely absent."""
        words = self._words[(hashes >> _WORD_SHIFT) & (len(self._words) - 1)]
        matches = np.ones(len(hashes), np.int64)
        for shift in _BIT_SHIFTS:
            matches &= words >> ((hashes >> shift) & 63)
        return matches.astype(bool)
