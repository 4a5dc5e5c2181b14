"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams. Each family has a one-vs-rest classifier.
Within a family, one-vs-one classifiers vote on the language, which lets each of them rely on the few n-grams that
distinguish its two languages.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.frames import sanitize_text
from eventledger.llm.sampling import bounded_sample
from eventledger.llm.workers import with_arrow_columns
from eventledger.sources.ledger import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Families of closely related languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "jv", "ms", "su"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

_BUCKET_BITS = 13
_LONGEST_NGRAM = 4
_LETTER = r"\p{L}"
_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CONFIDENCE_SLOPE = 4.0
_MAX_EPOCHS = 30


@dataclass(frozen=True)
class LanguageFamilyModel:
    """A language family with its one-vs-rest weights and the one-vs-one weights of each language pair, in order."""

    name: str
    languages: tuple[str, ...]
    against_others: np.ndarray
    between_pairs: np.ndarray

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """Return the language with the most pairwise votes and its confidence. Ties go to the largest minimum margin."""
        num_languages = len(self.languages)
        margins = np.zeros((num_languages, num_languages))
        margins[np.triu_indices(num_languages, 1)] = self.between_pairs @ features
        margins = margins - margins.T + np.diag(np.full(num_languages, np.inf))
        min_margins = margins.min(axis=1)
        best_idx = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.languages[best_idx], 1 / (
            1 + np.exp(-_CONFIDENCE_SLOPE * min_margins[best_idx])
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier made up of one trained model per language family."""

    families: tuple[LanguageFamilyModel, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text: str = "text",
        label: str = "lang",
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
        max_examples: int = 1000,
        cost: float = 10.0,
    ) -> Self:
        """Train on at most ``max_examples`` distinct texts per language, and about as many per class of each SVM.

        Each SVM is trained in its own task. Rows with a null label or no letters are ignored. More than
        ``MAX_LANGUAGES`` labels raise ``ValueError``, which bounds the size of the model sent to the executors.
        """
        training_df = labelled_df.select(
            sanitize_text(text).alias("text"),
            F.col(quoted(label)).cast("string").alias("language"),
        )
        sample = bounded_sample(
            training_df.dropna().filter(F.col("text").rlike(_LETTER)),
            max_examples,
            per="language",
        )
        languages = sorted(
            row[0]
            for row in sample.select("language")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The column {label} has more than {MAX_LANGUAGES} values; it can hardly be a language."
            )

        family_by_language = {
            language: name for name, members in families.items() for language in members
        }
        languages_by_family = defaultdict(tuple)
        for language in languages:
            languages_by_family[family_by_language.get(language, language)] += (
                language,
            )
        one_vs_rest = {
            name: (members, tuple(sorted({*languages} - {*members})))
            for name, members in languages_by_family.items()
        }
        one_vs_one = {
            name: [((a,), (b,)) for a, b in combinations(members, 2)]
            for name, members in languages_by_family.items()
        }
        class_pairs = [
            *one_vs_rest.values(),
            *(pair for pairs in one_vs_one.values() for pair in pairs),
        ]
        classifiers = dict(
            zip(
                class_pairs, _train_classifiers(sample, class_pairs, max_examples, cost)
            )
        )

        def build_family_model(name: str) -> LanguageFamilyModel:
            pair_weights = np.array(
                [classifiers[pair] for pair in one_vs_one[name]], np.float32
            ).reshape(-1, 1 << _BUCKET_BITS)
            return LanguageFamilyModel(
                name,
                languages_by_family[name],
                classifiers[one_vs_rest[name]],
                pair_weights,
            )

        return cls(tuple(map(build_family_model, languages_by_family)))

    def predict(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``family``, ``language`` and a ``confidence`` from 0 to 1 that increases with the prediction's margins.

        A text that is null or has no letters gets ``und`` for both and confidence 0, as does every text if the model
        had no training examples. Each text is classified independently and in full, ties go to the first language by
        name, and input columns with those three names are replaced.
        """
        return with_arrow_columns(
            docs,
            sanitize_text(text),
            self._predictions,
            "family string, language string, confidence double",
        )

    def _predictions(self, texts: pa.Array) -> list[list]:
        family_weights = np.array([family.against_others for family in self.families])

        def classify(features: np.ndarray) -> tuple[str, str, float]:
            odds = np.exp(
                _CONFIDENCE_SLOPE / 2 * (family_weights @ features).astype(float)
            )
            family = self.families[odds.argmax()]
            language, confidence = family.choose(features)
            return family.name, language, float(confidence * odds.max() / odds.sum())

        rows = [
            (
                classify(_extract_features(text))
                if has_letter and self.families
                else (UNDETERMINED, UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(
                texts.to_pylist(), pc.match_substring_regex(texts, _LETTER).to_pylist()
            )
        ]
        return [[row[column] for row in rows] for column in range(3)]


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams, a unit vector for any text length."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_ONLY_LETTERS), np.uint8
    )
    is_letter = data != ord(" ")
    data = data[np.append(True, is_letter[1:] | is_letter[:-1])]
    counts = np.zeros(1 << _BUCKET_BITS, np.float32)
    hashes = np.ones(len(data) + 1, np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ data[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - _BUCKET_BITS), minlength=len(counts))
    return np.sqrt(counts / counts.sum())


def _train_classifiers(
    sample: DataFrame, class_pairs: list[tuple], examples_per_class: int, cost: float
) -> list[np.ndarray]:
    """Train a binary SVM for each (positive, negative) pair of language sets and return the weight vectors."""
    assignments = [
        {
            "contest": classifier_id,
            "language": language,
            "sign": sign,
            "quota": -(-examples_per_class // len(class_languages)),
        }
        for classifier_id, class_pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), class_pair)
        for language in class_languages
    ]
    assignments = create_literal_df(
        sample.sparkSession,
        assignments,
        "contest int, language string, sign int, quota int",
    )

    def encode_features(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                _extract_features(text).astype(np.float16).tobytes()
                for text in texts.to_pylist()
            ]
        ]

    def train(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group, [("rank", "ascending"), ("language", "ascending")]
        ).to_numpy()
        features = np.array(
            [
                np.frombuffer(group["features"][i].as_buffer(), np.float16)
                for i in order
            ],
            np.float32,
        )
        weights = _train_linear_svm(features, group["sign"].to_numpy()[order], cost)
        return pa.table(
            {"contest": group["contest"][:1], "weights": [weights.tobytes()]}
        )

    hashed = sample.withColumn("draw", F.xxhash64("text"))
    examples = with_arrow_columns(
        hashed, F.col("text"), encode_features, "features binary"
    )
    ranked = examples.withColumn(
        "rank", F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    )
    training_df = (
        ranked.join(F.broadcast(assignments), "language")
        .filter("rank <= quota")
        .drop("text", "draw", "quota")
    )
    by_classifier = training_df.repartition(len(class_pairs) or 1, "contest")
    weights_by_id = dict(
        by_classifier.groupBy("contest")
        .applyInArrow(train, "contest int, weights binary")
        .collect()
    )
    return [
        np.frombuffer(weights_by_id[classifier_id], np.float32)
        for classifier_id in range(len(class_pairs))
    ]


def _train_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise hinge loss over unit vectors by dual coordinate descent (Hsieh et al., 2008).

    No intercept is fitted: a short text has a small dot product with any weights, so an intercept would dominate.
    """
    weights = np.zeros(features.shape[1], np.float32)
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    labels = labels.tolist()
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            step = min(
                max(1 - labels[i] * float(features[i] @ weights), -alphas[i]),
                cost - alphas[i],
            )
            if step:
                alphas[i] += step
                weights += step * labels[i] * features[i]
                max_step = max(max_step, abs(step))
        if max_step < 1e-2:
            break
    return weights
