"""Encode batches of texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once."""

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventledger.llm.words import Words, to_list_array, hash_texts, get_utf8_buffers

_MEMORY_SLOTS = 1 << 22
_BYTES_PER_SLOT = 12
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 64
_SPACE = 0x20
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Allowed split positions, relative to a pair of adjacent bytes.
_BEFORE, _BETWEEN = 1, 2


class Encoder:
    """Caching encoder that exactly matches the library's full-text ids, without special tokens, truncation or padding.

    A byte-level tokenizer never merges across the boundary before a word's leading space, or between a word and its
    trailing punctuation. Texts are split at these boundaries, and the ids of recent words are cached. For other
    tokenizers, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._cut_at, self._token_bytes = _build_split_tables(
            json.loads(tokenizer_json)
        )
        self._memory = _WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> pa.LargeBinaryArray:
        """Return each text's token ids as raw bytes, with ``end_id`` appended."""
        data, offsets = get_utf8_buffers(texts)
        split_types = self._cut_at.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_types == _BEFORE
        is_boundary[1:-1] |= split_types == _BETWEEN
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        words = Words.cut(data, starts, np.searchsorted(starts, offsets))

        distinct_words = words.vocabulary.cast(pa.large_binary())
        slots = hash_texts(distinct_words) % np.uint64(_MEMORY_SLOTS)
        cached_ids, is_miss = self._memory.recall(distinct_words, slots)
        new_words = distinct_words.filter(is_miss)
        new_ids = self._tokenize(new_words)
        self._memory.learn(new_words, new_ids, slots[is_miss])
        encoded_words = pc.replace_with_mask(cached_ids, is_miss, new_ids)

        separator, end_token = pa.array(
            [b"", np.array(end_id, self._id_type).tobytes()], pa.large_binary()
        )
        encoded_texts = pc.binary_join(
            to_list_array(encoded_words.take(words.ids), words.counts), separator
        )
        return pc.binary_join_element_wise(encoded_texts, end_token, separator)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. For speed, concatenate those that start with a boundary and split the ids by byte length."""
        data, offsets = get_utf8_buffers(words)
        data = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        can_concat = (lengths > 1) & (
            self._cut_at[data[starts], data[starts + 1]] == _BEFORE
        )

        data, offsets = get_utf8_buffers(words.filter(can_concat))
        ids, _ = self._library_ids(
            _to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        )
        concat_ids = _to_binary_array(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right"),
        )
        standalone_ids = _to_binary_array(*self._library_ids(words.filter(~can_concat)))
        order = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(concat_ids) + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays([concat_ids, standalone_ids]).take(order)

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Encodings are large, so small batches limit memory use."""
        texts = texts.cast(pa.large_string()).to_pylist()
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            e.ids
            for batch in batches
            for e in self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), self._id_type), np.cumsum(
            [0, *map(len, ids)]
        )


class _WordCache:
    """Direct-mapped cache of words and their token ids, backed by a fixed-size buffer that is cleared when full.

    Each slot points to the last word stored in it, so looking up a whole batch takes only a few array operations.
    """

    def __init__(self) -> None:
        self._entries = np.zeros((_MEMORY_SLOTS, 2), np.int32)
        self._bounds = np.zeros(_MEMORY_SLOTS, np.int64)
        self._data = np.zeros(_MEMORY_SLOTS * _BYTES_PER_SLOT, np.uint8)
        self._size = 1

    def recall(self, words: pa.Array, slots: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids in each word's slot and a mask of cache misses, where the slot holds another word."""
        stored = _to_binary_array(self._data, self._bounds[: self._size + 1])
        entries = self._entries[slots]
        is_miss = pc.not_equal(stored.take(entries[:, 0]), words)
        return stored.take(entries[:, 1]), is_miss.to_numpy(zero_copy_only=False)

    def learn(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Cache the words' token ids, or clear the cache if they do not fit."""
        data, offsets = get_utf8_buffers(pa.concat_arrays([words, ids]))
        start, used = self._size, self._bounds[self._size]
        if start + len(offsets) > len(self._bounds) or used + len(data) > len(
            self._data
        ):
            self._entries[:], self._size = 0, 1
            return
        (
            self._data[used : used + len(data)],
            self._bounds[start : start + len(offsets)],
        ) = (data, used + offsets)
        self._size += 2 * len(words)
        slots, word_indices = np.unique(slots, return_index=True)
        self._entries[slots] = start + np.column_stack(
            [word_indices, len(words) + word_indices]
        )


def get_token_id_dtype(tokenizer_json: str, end_id: int) -> str:
    """Return the narrowest little-endian NumPy dtype (16 or 32 bits) that fits all token ids, including ``end_id``."""
    return (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.py_buffer(
        offsets if values.itemsize == 1 else offsets * values.itemsize
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _build_split_tables(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the allowed split position of each byte pair and the byte length of each token."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    split_table = np.zeros((256, 256), np.uint8)
    if not (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(" " in token["content"] for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        return split_table, np.zeros(0, np.int64)

    alnum = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    split_table[_SPACE, _SPACE + 1 :], split_table[_SPACE, _WHITESPACE_LEAD_BYTES] = (
        _BEFORE,
        0,
    )
    split_table[np.ix_(alnum, punctuation)] = split_table[
        alnum + punctuation, ord("\n")
    ] = _BETWEEN
    for token in added_tokens:
        for pair in pairwise(b" " + token["content"].encode()):
            split_table[pair] = 0
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    token_byte_lengths = np.zeros(max(lengths) + 1, np.int64)
    token_byte_lengths[list(lengths)] = list(lengths.values())
    return split_table, token_byte_lengths
