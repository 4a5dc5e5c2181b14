"""Count tokens for a SentencePiece BPE model without materializing them."""

from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from eventledger.llm.frames import sanitize_text
from eventledger.llm.words import Words, get_utf8_buffers
from eventledger.llm.workers import with_arrow_columns

_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_RUN_LENGTH = 32
_PAIR_HASH_BITS = 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PIECE = ModelProto.SentencePiece


def count_tokens(
    docs: DataFrame, model_file: str | Path, *, text: str = "text"
) -> DataFrame:
    """Add the columns ``n_bytes`` (UTF-8 byte length) and ``n_tokens`` (token count, excluding special tokens).

    Strings such as ``<s>`` are treated as ordinary text. Null or empty text yields 0 for both counts, and long text is
    counted without truncation. Duplicate rows are preserved, and existing columns with those names are replaced. The
    model is read on the driver. Raises ``ValueError`` unless it is a BPE model with byte fallback and no user-defined
    or unused pieces.
    """
    model = Path(model_file).read_bytes()
    _compute_merge_ranks(model)

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), _get_token_counter(model).count(texts)]

    return with_arrow_columns(
        docs, sanitize_text(text), count_batch, "n_bytes bigint, n_tokens bigint"
    )


class TokenCounter:
    """Count the tokens in a text as the number of initial symbols minus the number of BPE merges.

    Two characters can only merge if they are adjacent in some vocabulary piece. Splitting texts between all other pairs
    gives *runs*, mostly words and punctuation marks, that merge independently. Each distinct run is therefore processed
    once, and the counts of recent runs are cached.
    """

    def __init__(self, model: bytes) -> None:
        self._ranks = _compute_merge_ranks(model)
        self._characters = frozenset(piece for piece in self._ranks if len(piece) == 1)
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._remembered = lru_cache(_MAX_CACHE_ENTRIES)(self._tokens)
        pairs = {
            piece[i : i + 2] for piece in self._ranks for i in range(len(piece) - 1)
        }
        # Hash collisions are harmless: they only leave a run unsplit.
        self._may_join = np.zeros(1 << _PAIR_HASH_BITS, bool)
        self._may_join[_hash_char_pairs("".join(pairs))[::2]] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens the model would produce for each text."""
        runs = self._runs(self._normalizer.normalize(texts.to_pylist()))
        cached = self._remembered
        uncached = self._tokens
        distinct_runs = runs.vocabulary.to_numpy(zero_copy_only=False)
        token_counts = [
            cached(run) if len(run) <= _MAX_CACHED_RUN_LENGTH else uncached(run)
            for run in distinct_runs
        ]
        cumulative_counts = np.append(
            0, np.cumsum(np.array(token_counts, np.int64)[runs.ids])
        )
        return np.diff(cumulative_counts[runs.offsets])

    def _runs(self, texts: list[str]) -> Words:
        data, offsets = get_utf8_buffers(pa.array(texts, pa.large_string()))
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[character_starts[1:]] = ~self._may_join[
            _hash_char_pairs("".join(texts))
        ]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        return Words.cut(data, starts, np.searchsorted(starts, offsets))

    def _tokens(self, run: str) -> int:
        num_symbols = len(run)
        if not self._characters.issuperset(run):
            # An out-of-vocabulary character falls back to one symbol per byte and is never merged.
            num_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in run
            )
        return num_symbols - count_merges(run, self._ranks)


def count_merges(text: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in a text, always merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols start as characters and form a doubly linked list indexed by start position. The heap holds
    ``(rank, start, middle, end)`` for adjacent pairs; stale entries, whose symbols have since changed, are skipped when
    popped. Runs in O(n log n) time for n characters.
    """
    size, get_rank = len(text), ranks.get
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    num_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        num_merges += 1
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        prev_start = prev_pos[start]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := get_rank(text[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, start, end))
        if next_end <= size and (rank := get_rank(text[start:next_end])) is not None:
            heappush(heap, (rank, start, end, next_end))
    return num_merges


def _hash_char_pairs(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters to ``_PAIR_HASH_BITS`` bits."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * _GOLDEN_RATIO ^ code_points[1:]) * _GOLDEN_RATIO >> (
        32 - _PAIR_HASH_BITS
    )


def _compute_merge_ranks(model: bytes) -> dict[str, int]:
    """Return each piece's dense rank by descending score, starting at 0."""
    proto = ModelProto.FromString(model)
    if (
        proto.trainer_spec.model_type != TrainerSpec.BPE
        or not proto.trainer_spec.byte_fallback
    ):
        raise ValueError(
            "Tokens can be counted only for a BPE model with byte fallback."
        )
    if any(
        piece.type in (_PIECE.USER_DEFINED, _PIECE.UNUSED) for piece in proto.pieces
    ):
        raise ValueError(
            "Tokens cannot be counted for a model with user-defined or unused pieces."
        )
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == _PIECE.NORMAL
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: rank_by_score[score] for piece, score in scores.items()}


@lru_cache(1)
def _get_token_counter(model: bytes) -> TokenCounter:
    """Return one counter per worker process, so that its cache is reused across tasks."""
    return TokenCounter(model)
