"""A toxicity classifier regularised against identity term bias.

The model is a sparse logistic regression on words and word prefixes. Abuse often targets the same few groups, so a
naive classifier learns to associate their names with toxicity. Following Garg et al., "Counterfactual Fairness in Text
Classification through Robustness" (2019), every labelled sentence with an identity term is paired with copies in which
the term is swapped for its counterparts, and training penalises the squared difference in log-odds.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.frames import sanitize_text
from eventledger.llm.sampling import bounded_sample
from eventledger.llm.words import ALPHANUMERIC_WORD_RULE, to_list_array
from eventledger.llm.workers import with_arrow_columns, compute_partial_aggregates

# Identity terms. Terms in the same group are interchangeable within a sentence.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("transgender", "nonbinary", "cisgender"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    ("african", "arab", "asian", "black", "european", "hispanic", "white"),
    ("blind", "deaf", "disabled", "nondisabled"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("she", "he"),
)

MAX_EXAMPLES = 20_000

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_FEATURE_LENGTH = 32
_NON_ASCII_PUNCTUATION = r"[\xA0-\xBF\x{2000}-\x{206F}]"
_SENTENCE_END = r"[.!?\n]+"
_SENTENCE_BATCH_SIZE = 2000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log-odds are ``intercept`` plus the sum of weight * log2(1 + count) over all features.

    A feature is a word prefix, or a whole word followed by a space. Weights are non-negative, so padding abusive text
    with benign content cannot lower its score.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text: str = "text",
        label: str = "toxic",
        identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
        counterfactual_penalty: float = 2.0,
        l1: float = 0.3,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = 1024,
    ) -> Self:
        """Train on at most ``max_examples`` distinct labelled texts. Rows with a null label are ignored.

        Spark selects the ``max_features`` features most correlated with toxicity and aggregates the counterfactual
        pairs. Only the selected feature values, at most ``max_examples * max_features``, are collected for the solver.
        If there are no toxic examples, every text gets the same low score.
        """
        is_toxic = F.col(quoted(label)).cast("boolean").alias("toxic")
        sample_df = bounded_sample(
            labelled_df.select(sanitize_text(text).alias("text"), is_toxic).dropna(),
            max_examples,
        )
        features = _select_features(sample_df, max_features)

        def build_sparse_rows(texts: pa.Array) -> list[pa.Array]:
            _, rows, columns, values = _build_feature_matrix(texts, features)
            lengths = np.bincount(rows, minlength=len(texts))
            return [to_list_array(columns, lengths), to_list_array(values, lengths)]

        training_df = with_arrow_columns(
            sample_df,
            F.col("text"),
            build_sparse_rows,
            "columns array<int>, values array<float>",
        )
        training_df = training_df.select(
            F.xxhash64("text", "toxic").alias("order"), "toxic", "columns", "values"
        )
        penalty = counterfactual_penalty * _build_counterfactual_penalty(
            sample_df, features, identity_groups
        )
        intercept, weights = _fit_coordinate_descent(
            training_df.toArrow().sort_by("order"), penalty, l1
        )
        return cls(
            intercept,
            {
                name: weight
                for name, weight in zip(features.to_pylist(), weights.tolist())
                if weight
            },
        )

    def score(self, docs_df: DataFrame, *, text: str = "text") -> DataFrame:
        """Add or replace ``toxicity``, a deterministic score from 0 to 1 that depends only on the row's full text.

        Text with no matching features, including null or empty text, gets the minimum score.
        """
        return with_arrow_columns(
            docs_df, sanitize_text(text), self._probabilities, "toxicity double"
        )

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        _, rows, columns, values = _build_feature_matrix(
            texts, pa.array(list(self.weights), pa.large_string())
        )
        contributions = np.array(list(self.weights.values()))[columns] * values
        return [_sigmoid(self.intercept + np.bincount(rows, contributions, len(texts)))]


def _build_feature_matrix(texts: pa.Array, features: pa.Array | None = None) -> tuple:
    """Return the features (by default, all in ``texts``) and the rows, columns and values of the sparse COO matrix."""
    words = ALPHANUMERIC_WORD_RULE.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )
    lengths = pc.utf8_length(words.vocabulary)
    whole_words = pc.utf8_slice_codeunits(
        pc.utf8_replace_slice(words.vocabulary, 1 << 30, 1 << 30, " "),
        0,
        _MAX_FEATURE_LENGTH,
    )
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(whole_words, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([whole_words, *stems])
    if features is None:
        features = candidates.drop_null().unique()

    feature_ids_by_word = (
        pc.index_in(candidates, features)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(whole_words))
    )
    positions = np.flatnonzero((feature_ids_by_word >= 0).any(axis=0)[words.ids])
    feature_ids = feature_ids_by_word[:, words.ids[positions]]
    flat_indices, counts = np.unique(
        (words.text_at(positions) * len(features) + feature_ids)[feature_ids >= 0],
        return_counts=True,
    )
    return (
        features,
        *np.divmod(flat_indices, max(len(features), 1)),
        np.log2(1 + counts),
    )


def _select_features(sample_df: DataFrame, max_features: int) -> pa.Array:
    """Select the top features found in at least two toxic texts, by descending correlation with the label."""

    def compute_doc_frequencies(texts: pa.Array) -> list:
        features, _, columns, _ = _build_feature_matrix(texts)
        return [features, np.bincount(columns, minlength=len(features))]

    num_toxic, num_clean = sample_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    toxic_counts_df = compute_partial_aggregates(
        sample_df.filter("toxic"),
        F.col("text"),
        compute_doc_frequencies,
        "feature string, in_toxic int",
    )
    clean_counts_df = compute_partial_aggregates(
        sample_df.filter("NOT toxic"),
        F.col("text"),
        compute_doc_frequencies,
        "feature string, in_clean int",
    )
    counts = toxic_counts_df.unionByName(
        clean_counts_df, allowMissingColumns=True
    ).groupBy("feature")
    counts = counts.agg(
        F.expr("sum(in_toxic) AS a"), F.expr("coalesce(sum(in_clean), 0) AS b")
    )
    correlation_score = F.expr(
        f"(a * {num_clean} - b * {num_toxic}) / sqrt((a + b) * ({num_toxic + num_clean + 1} - a - b))"
    )
    ranked_df = counts.filter((F.col("a") > 1) & (correlation_score > 0)).orderBy(
        correlation_score.desc(), F.length("feature"), "feature"
    )
    return pa.array(
        [row.feature for row in ranked_df.limit(max_features).collect()],
        pa.large_string(),
    )


def _build_counterfactual_penalty(
    sample_df: DataFrame, features: pa.Array, groups: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build C such that ``w @ C @ w`` sums each sentence's mean squared logit difference under identity term swaps."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    identity_indices = np.unique(
        _build_feature_matrix(pa.array(list(alternatives), pa.string()), features)[2]
    )
    penalty = np.zeros((len(features), len(features)))
    if not len(identity_indices):
        return penalty
    identity_pattern = rf"\b(?:{'|'.join(map(re.escape, alternatives))})\b"
    num_swaps = max(map(len, alternatives.values()))
    identity_features = features.take(identity_indices)

    def build_dense_matrix(sentences: list[str]) -> np.ndarray:
        _, rows, columns, values = _build_feature_matrix(
            pa.array(sentences, pa.string()), identity_features
        )
        matrix = np.zeros((len(sentences), len(identity_features)))
        matrix[rows, columns] = values
        return matrix

    def swap_identity_terms(sentences: Sequence[str], swap_index: int) -> list[str]:
        replacements = {
            term: choices[swap_index % len(choices)]
            for term, choices in alternatives.items()
        }
        return [
            re.sub(identity_pattern, lambda match: replacements[match[0]], sentence)
            for sentence in sentences
        ]

    def compute_partial_penalty(texts: pa.Array) -> list[np.ndarray]:
        sentences = pc.split_pattern_regex(
            pc.utf8_lower(texts), _SENTENCE_END
        ).flatten()
        sentences = sentences.filter(
            pc.match_substring_regex(sentences, identity_pattern)
        )
        total = np.zeros((len(identity_features), len(identity_features)))
        for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
            batch = sentences[start : start + _SENTENCE_BATCH_SIZE].to_pylist()
            original = build_dense_matrix(batch)
            for swap_index in range(num_swaps):
                delta = (
                    build_dense_matrix(swap_identity_terms(batch, swap_index))
                    - original
                )
                total += delta.T @ delta / num_swaps
        rows, columns = np.nonzero(total)
        return [identity_indices[rows], identity_indices[columns], total[rows, columns]]

    partials_df = compute_partial_aggregates(
        sample_df,
        F.col("text"),
        compute_partial_penalty,
        "row int, column int, value double",
    )
    for row, column, value in (
        partials_df.groupBy("row", "column").sum("value").collect()
    ):
        penalty[row, column] = round(value, 6)
    return penalty


def _fit_coordinate_descent(
    examples: pa.Table, penalty: np.ndarray, l1: float
) -> tuple[float, np.ndarray]:
    """Minimise log loss + ``l1 * sum(w)`` + ``w @ penalty @ w`` subject to w >= 0 with coordinate-wise Newton steps."""
    labels = examples["toxic"].to_numpy().astype(float)
    columns = pc.list_flatten(examples["columns"]).to_numpy()
    sort_indices = np.argsort(columns, kind="stable")
    split_offsets = np.cumsum(np.bincount(columns, minlength=len(penalty)))
    rows_by_feature = np.split(
        pc.list_parent_indices(examples["columns"]).to_numpy()[sort_indices],
        split_offsets,
    )
    values_by_feature = np.split(
        pc.list_flatten(examples["values"]).to_numpy()[sort_indices], split_offsets
    )

    # Add two featureless pseudo-examples (clean with weight 1, toxic with weight 0.1) to keep the intercept finite.
    labels, sample_weights = np.append(labels, [0, 1]), np.append(
        np.ones(len(labels)), [1, 0.1]
    )
    intercept = math.log(sample_weights @ labels / (sample_weights @ (1 - labels)))
    weights = np.zeros(len(penalty))
    logits = np.full(len(labels), intercept)
    for iteration in range(_MAX_ITERATIONS):
        is_full_pass, max_step = iteration % 5 == 0, 0.0
        for feature in range(len(weights)) if is_full_pass else np.flatnonzero(weights):
            rows = rows_by_feature[feature]
            values = values_by_feature[feature]
            probs = _sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows]) + l1 + 2 * penalty[feature] @ weights
            )
            curvature = (
                values**2 @ (probs * (1 - probs)) + 2 * penalty[feature, feature] + l1
            )
            step = max(min(-gradient / curvature, 1.0), -1.0, -weights[feature])
            weights[feature] += step
            logits[rows] += step * values
            max_step = max(max_step, abs(step))
        probs = _sigmoid(logits)
        step = float(
            np.clip(
                sample_weights
                @ (labels - probs)
                / (sample_weights @ (probs * (1 - probs))),
                -1,
                1,
            )
        )
        intercept = intercept + step
        logits = logits + step
        if is_full_pass and max(max_step, abs(step)) < _TOLERANCE:
            break
    return intercept, weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
