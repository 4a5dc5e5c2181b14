"""Test source quotas, min-cost max-flow allocation and document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventledger.llm import mixing
from eventledger.llm.mixing import mix_sources
from eventledger.llm.quota_flow import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_min_cost_max_flow,
)
from tests.llm.samples import assert_columns_preserved, with_conflicting_columns
from tests.support import rows, table

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def mix_by_word_count(docs_df, weights, **options):
    return mix_sources(
        docs_df, weights, F.col("words"), identity=["doc_id", "words"], **options
    )


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, None: 1000, "unweighted": 50}
    weights = {"a": 2, "b": 1, None: 1}
    assert compute_capped_targets(sizes, weights, Fraction(600), 2) == {
        "a": 20,
        "b": 200,
        None: 380,
        "unweighted": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), (None,), ("a", "b"), ("b", None), ("a", None)], 3
    )
    sizes = {p: rng.randint(0, 3) for p in patterns}
    quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts: tuple) -> tuple:
        outflow = {
            p: sum(amount for arc, amount in zip(arcs, amounts) if arc[0] == p)
            for p in patterns
        }
        inflow = {
            s: sum(amount for arc, amount in zip(arcs, amounts) if arc[1] == s)
            for s in quotas
        }
        if any(outflow[p] > 2 * sizes[p] for p in patterns) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return (-1, 0)
        cost = sum(
            (unit * STEPS_PER_EPOCH - 1) // sizes[p]
            for p in patterns
            for unit in range(1, outflow[p] + 1)
        )
        return (sum(amounts), -cost)

    flow = solve_min_cost_max_flow(sizes, quotas, 2)
    best_score = max(
        map(score_flow, product(*[range(quotas[source] + 1) for _, source in arcs]))
    )
    assert (
        score_flow(tuple(flow[source].get(pattern, 0) for pattern, source in arcs))
        == best_score
    )


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    records = [
        (key, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(100))
        for key in range(900)
    ]
    records += [
        (None, "a", None),
        (None, "a", -5),
        (5, "void", 0),
        (6, "unweighted", 40),
        *[(7, "twins", 50)] * 300,
    ]
    weights = {"hot": 1, "a": 1, "b": 9, None: 0.5, "void": 1, "twins": 1}
    docs_df = table(spark, records, DOCUMENT_SIZE_SCHEMA)
    mix = mix_by_word_count(docs_df, weights, budget=0.6)
    sampled_words = Counter()
    for row in mix.documents.collect():
        assert 0 <= row.copies <= 2 and row.drawn_for == [row.source] * row.copies
        sampled_words[row.source] += row.copies * max(row.words or 0, 0)
    summary = {row.source: row for row in mix.sources.collect()}
    assert (
        summary["b"].target == 2 * summary["b"].source_size
        and summary["unweighted"].target == 0
    )
    assert all(
        abs(sampled_words[source] - row.target) <= 50 for source, row in summary.items()
    )
    assert rows(mix.documents, "doc_id", "source", "words") == rows(docs_df)

    columns = ("doc_id", "source", "copies")
    assert rows(
        mix_by_word_count(docs_df.repartition(7), weights, budget=0.6).documents,
        *columns
    ) == rows(mix.documents, *columns)
    assert rows(
        mix_by_word_count(docs_df, weights, budget=0.6, seed=1).documents, *columns
    ) != rows(mix.documents, *columns)


def test_multi_source_documents_are_assigned_to_avoid_repetition(spark):
    records = [
        (key, ["web"] if key < 100 else ["web", "code", "web"], 10)
        for key in range(200)
    ] + [(200, [], 0)]
    mix = mix_by_word_count(
        table(spark, records, "doc_id bigint, source array<string>, words bigint"),
        {"web": 1, "code": 1},
    )
    assert rows(mix.expanded(), "doc_id", "drawn_for") == [
        (key, "web" if key < 100 else "code") for key in range(200)
    ]


def test_handles_empty_tables_and_conflicting_columns_and_rejects_too_many_patterns(
    spark, monkeypatch
):
    assert (
        mix_by_word_count(table(spark, [], DOCUMENT_SIZE_SCHEMA), {}).documents.count()
        == 0
    )
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a", 10)] * 4, DOCUMENT_SIZE_SCHEMA),
        "Copies",
        "pattern",
        "draw",
        "size",
        "row",
        "seen",
    )
    sampled_df = mix_by_word_count(docs_df, {"a": 1}, budget=1.5).documents
    assert rows(sampled_df, "copies") == [(1,), (1,), (2,), (2,)]
    assert_columns_preserved(sampled_df, "pattern", "draw", "size", "row", "seen")
    monkeypatch.setattr(mixing, "MAX_PATTERN_BYTES", 10)
    with pytest.raises(ValueError, match="too many combinations"):
        mix_by_word_count(docs_df, {"a": 1})
