"""Allow or block URLs using explicit rules, falling back to a logistic regression on character n-grams.

Parsing, rules, features and scores are Spark SQL expressions, so classification takes a single pass with no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.frames import columns_except, sanitize_text
from eventledger.llm.sampling import bounded_sample

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic model whose log-odds of blocking are ``intercept`` plus the weights of a URL's hashed n-grams."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        url: str = "url",
        blocked: str = "blocked",
        num_buckets: int = 1 << 14,
        max_examples: int = 20_000,
        l2: float = 1e-3,
    ) -> Self:
        """Train on at most ``max_examples`` distinct labelled URLs. Rows with a null label are ignored.

        If either class is missing, every URL scores the smoothed fraction of blocked examples (0.5 for empty input).
        """
        label = F.col(quoted(blocked)).cast("boolean").cast("double").alias("label")
        sample_df = bounded_sample(
            labelled_df.select(*extract_host_and_path(url), label).dropna(),
            max_examples,
        )
        num_positive, num_negative = sample_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (num_positive and num_negative):
            return cls(math.log((num_positive + 1) / (num_negative + 1)), (0.0,))

        vocabulary = [str(bucket) for bucket in range(num_buckets)]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="buckets", outputCol="features"
        )
        training_df = vectorizer.transform(
            sample_df.withColumn(
                "buckets", _hash_ngrams(num_buckets).cast("array<string>")
            )
        )
        model = LogisticRegression(
            regParam=l2, standardization=False, maxIter=40, tol=1e-4
        ).fit(training_df)
        return cls(
            model.intercept, tuple(model.coefficients.toArray().round(6).tolist())
        )

    def score(self) -> Column:
        """Return the block probability, computed from the ``host`` and ``path`` columns."""
        buckets = _hash_ngrams(len(self.weights))

        def compute_log_odds(weights: Column) -> Column:
            return F.aggregate(
                buckets,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )

        # An array literal costs one JVM call per weight. A delimited string costs one in total and is constant-folded.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        return 1 / (1 + F.exp(-F.transform(F.array(weights), compute_log_odds)[0]))


def filter_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    A matching rule sets the verdict. Without one, it is ``block`` if the score exceeds ``threshold``, else ``allow``.
    A null URL is scored as an empty host and path. Rows are classified independently, including duplicates, and input
    columns with those five names are replaced.
    """
    scored_df = apply_rules(pages_df, rules, url=url).withColumn(
        "block_score", model.score()
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def apply_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if no rule matches).

    Block rules take precedence over allow rules of the same length.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    candidates = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([str(rule), rule.verdict]),
        )
        for rule in sorted_rules
    ]
    best_match = F.coalesce(*candidates, F.lit(None).cast("array<string>"))
    parsed_df = pages_df.select(
        *columns_except(pages_df, ["host", "path"]), *extract_host_and_path(url)
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the ``host`` and ``path`` columns. Both are empty if the URL is null or has no ``://``.

    The host runs from after the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from the end of the host to the next ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")


def _hash_ngrams(num_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets. Host and path are hashed separately, with start and end markers."""

    def hash_component(component: str, length: int) -> Column:
        # A lookahead extracts overlapping n-grams in linear time; each substring() call would rescan from the start.
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), component, F.lit("$")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(component), ngram), F.lit(num_buckets)),
        )

    return F.array_distinct(
        F.concat(
            *[
                hash_component(component, n)
                for component in ("host", "path")
                for n in NGRAM_LENGTHS
            ]
        )
    )
