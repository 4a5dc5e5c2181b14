"""Vectorized word tokenization and shingling for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.workers import prepare_workers

_SPACE = 0x20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordRule:
    """A tokenization rule that defines a word as a maximal run of characters not in the ASCII ``separators``."""

    separators: bytes

    @property
    def pattern(self) -> str:
        """A regular expression matching a single word."""
        return "[^" + "".join(f"\\x{byte:02X}" for byte in self.separators) + "]+"

    def count(self, text: Column) -> Column:
        """Count the words in non-null text. Avoids Spark's ``regexp_count``, which allocates a string per match."""
        prepare_workers(SparkSession.active())

        @F.arrow_udf("bigint")
        def count_words(texts: pa.Array) -> pa.Array:
            _, is_word_start, offsets = self._word_starts(texts)
            return pa.array(
                np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
            )

        return count_words(text)

    def split(self, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters."""
        data, is_word_start, offsets = self._word_starts(texts)
        is_word_byte = data != _SPACE
        return Words.cut(
            data[is_word_byte],
            np.flatnonzero(is_word_start[is_word_byte]),
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    def _word_starts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lowercased bytes with separators replaced by spaces, a word-start mask, and the text offsets."""
        data, offsets = get_utf8_buffers(texts)
        translation_table = bytes(
            _SPACE if byte in self.separators else byte for byte in range(256)
        ).lower()
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        follows_boundary = np.append(True, data == _SPACE)
        follows_boundary[offsets] = True
        return data, (data != _SPACE) & follows_boundary[:-1], offsets


WHITESPACE_WORD_RULE = WordRule(b"\t\n\v\f\r ")
ALPHANUMERIC_WORD_RULE = WordRule(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> Self:
        """Split UTF-8 ``data`` at the byte positions in ``starts`` and dictionary-encode the resulting words."""
        word_offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), word_offsets, pa.py_buffer(data)
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``ids`` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def shingles(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at the text's end."""
        word_hashes = hash_texts(self.vocabulary)[self.ids]
        shingle_hashes = word_hashes.copy()
        remaining = self.remaining()
        for shift in range(1, width):
            extended_hashes = (
                shingle_hashes[:-shift] * _ODD_MULTIPLIER + word_hashes[shift:]
            )
            np.copyto(
                shingle_hashes[:-shift],
                extended_hashes,
                where=remaining[:-shift] > shift,
            )
        return mix64(shingle_hashes).view(np.int64)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the words in each ``[start, end)`` span."""
        return to_list_array(
            self.vocabulary.take(self.ids[concat_ranges(starts, ends)]), ends - starts
        )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into a single array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def mark_adjacent_duplicates(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an adjacent value."""
    is_run_start = mark_run_starts(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
