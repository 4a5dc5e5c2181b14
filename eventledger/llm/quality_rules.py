"""Filter documents by quality using simple text statistics.

Two fixed rules reject documents that are clearly too short or too repetitive. No other thresholds are set by hand: an
isolation forest scores how anomalous a document's statistics are for the corpus, and labelled rows calibrate the score
threshold. Statistics are computed separately, so that the narrow result can be stored and reused for fitting and scoring.
"""

import string
from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.frames import sanitize_text
from eventledger.llm.isolation_forest import IsolationForest
from eventledger.llm.sampling import bounded_sample
from eventledger.llm.workers import with_arrow_columns

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_MARKS = (string.digits + string.punctuation).encode()
_SPACES = string.whitespace.encode()
_LETTER_MASK_TABLE = bytes(
    byte if byte in _MARKS + _SPACES else ord("a") for byte in range(256)
)
_SCORE_STEPS = 1000

# Features of the isolation forest. Length is excluded, since a long document is rare but not low quality. Duplicate
# lines count through their repeated words, so a short header that appears twice has little effect.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_plain_words", "n_words"),
)


class Statistics(NamedTuple):
    """Counts for a single text. Words are separated by ASCII whitespace, and lines by line feeds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # occurrences of # * $ % & | < >
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a trigram that occurs more than once
    n_capitals: int  # A to Z
    n_marks: int  # ASCII digits and punctuation
    n_plain_words: int  # words without ASCII digits or punctuation

    @classmethod
    def of(cls, text: str) -> "Statistics":
        """Compute the statistics of one text."""
        data = text.encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeat_starts = (
            [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
            if len(trigram_counts) < len(trigrams)
            else []
        )

        def count_chars(characters: bytes) -> int:
            return len(data) - len(data.translate(None, characters))

        return cls(
            n_words=len(words),
            word_chars=len(text) - count_chars(_SPACES),
            n_symbols=count_chars(_SYMBOLS),
            n_dup_lines=len(lines) - len(set(lines)),
            n_repeat_words=len(
                {start + offset for start in repeat_starts for offset in range(3)}
            ),
            n_capitals=count_chars(_CAPITALS),
            n_marks=count_chars(_MARKS),
            n_plain_words=sum(
                map(bytes.isalpha, data.translate(_LETTER_MASK_TABLE).split())
            ),
        )


def with_text_statistics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace one column per ``Statistics`` field, computed on the full text. All are 0 for null or empty text."""

    def compute_statistics(texts: pa.Array) -> np.ndarray:
        return (
            np.array(list(map(Statistics.of, texts.to_pylist())), np.int64)
            .reshape(-1, len(Statistics._fields))
            .T
        )

    return with_arrow_columns(
        docs,
        sanitize_text(text),
        compute_statistics,
        ", ".join(f"{name} bigint" for name in Statistics._fields),
    )


@dataclass(frozen=True)
class BaseRules:
    """Reject documents with fewer than ``min_words`` words, or over ``max_repeat_percent`` in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a predicate on the statistics columns that is true if a document fails either rule."""
        return F.expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )


@dataclass(frozen=True)
class QualityModel:
    """Quality filter that keeps documents that pass ``rules`` and have an anomaly score below ``threshold``."""

    rules: BaseRules
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        rules: BaseRules = BaseRules(),
        *,
        trees: int = 200,
        rows_per_tree: int = 128,
        seed: int = 0,
    ) -> Self:
        """Fit the forest, unsupervised, on at most ``trees * rows_per_tree`` distinct documents that pass the rules.

        Until it is calibrated, the model rejects only documents that fail the rules.
        """
        features_df = stats_df.filter(~rules.failed()).select(
            _ratio_features().alias("ratios")
        )
        sample = (
            bounded_sample(features_df, trees * rows_per_tree, seed=seed)
            .toArrow()["ratios"]
            .combine_chunks()
        )
        feature_matrix = np.unique(_to_feature_matrix(sample), axis=0)
        return cls(
            rules, IsolationForest.grow(feature_matrix, trees, rows_per_tree, seed), 1.0
        )

    def calibrated(self, labelled_df: DataFrame, *, label: str = "quality") -> Self:
        """Return a copy whose threshold minimises misclassifications over all statistics rows with a non-null ``label``.

        A true or non-zero label means good quality. Ties go to the median of the best thresholds, unless the threshold
        that rejects nothing is among them (as it is when there are no labels), in which case that one is used.
        """
        scored = self.judge(
            labelled_df.select(
                *Statistics._fields, F.col(quoted(label)).cast("boolean").alias("good")
            )
        )
        score_bins = scored.filter("NOT base_failed").groupBy(
            F.floor(F.col("anomaly") * _SCORE_STEPS)
        )
        error_deltas = np.zeros(_SCORE_STEPS + 1, np.int64)
        for bin_idx, delta in score_bins.agg(
            F.expr("count_if(NOT good) - count_if(good)")
        ).collect():
            error_deltas[bin_idx + 1] = delta
        errors = np.cumsum(error_deltas)
        best_bins = np.flatnonzero(errors == errors.min())
        return replace(
            self,
            threshold=float(
                best_bins[-1 if best_bins[-1] == _SCORE_STEPS else len(best_bins) // 2]
            )
            / _SCORE_STEPS,
        )

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add or replace ``anomaly``, ``base_failed`` and ``kept`` for every row of statistics, including duplicates.

        A null or empty text fails the rules, and a document whose anomaly score equals the threshold is rejected.
        """
        forest, failed = self.forest, self.rules.failed()
        scored = with_arrow_columns(
            stats_df,
            _ratio_features(),
            lambda ratios: [forest.anomaly(_to_feature_matrix(ratios))],
            "anomaly double",
        )
        return scored.withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & (F.col("anomaly") < self.threshold),
            }
        )


def _ratio_features() -> Column:
    return F.array(
        *[
            F.expr(f"{numerator} / greatest({denominator}, 1)")
            for numerator, denominator in _RATIOS
        ]
    )


def _to_feature_matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(-1, len(_RATIOS))
