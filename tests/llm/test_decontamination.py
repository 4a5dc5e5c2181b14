"""Test benchmark contamination detection against a brute-force sliding-window search."""

import pytest

from eventledger.llm import bloom
from eventledger.llm.decontamination import find_contamination
from eventledger.session import settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, table

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_spans_and_items_match_brute_force(spark, monkeypatch, huge_benchmark):
    """Results must be the same when the benchmark is too large for the Bloom filter and for a broadcast join."""
    passage = random_text(7, 30).split()
    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (10, random_text(8, 12)),
        (2, "One, two!"),
        (3, "ONE"),
    ]
    items += [
        (None, "no key at all"),
        (4, None),
        (5, "?!"),
        (6, random_text(1, 300)),
        (7, "w0 " * 10),
        (7, "w0 " * 10),
    ]
    items += [
        (100 + seed, random_text(seed, 5 + seed % 9, vocabulary=2))
        for seed in range(20)
    ]
    texts = [
        f"Before. {', '.join(passage[:12]).upper()} gap {'-'.join(passage[18:])}",
        " ".join(passage[:9]),
        " ".join(passage[21:]),
        " ".join(reversed(passage)),
        *[random_text(50 + seed, seed, vocabulary=2) for seed in range(60)],
    ]
    if huge_benchmark:
        monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if huge_benchmark else {}
    ):
        results = find_contamination(
            documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
            table(spark, items, ITEM_SCHEMA),
        ).collect()

    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    assert next(row.spans for row in results if row.doc_id == 0) == [(1, 13), (14, 26)]
    for row, (hit_positions, keys) in zip(
        results, brute_force.contamination([row.text for row in results], items)
    ):
        assert [
            position for start, end in row.spans for position in range(start, end)
        ] == sorted(hit_positions)
        assert (row.n_hit, row["items"], row.contaminated) == (
            len(hit_positions),
            keys,
            bool(hit_positions),
        )


def test_lower_threshold_matches_passages_with_one_changed_word(spark):
    texts = [
        "x a b c d CHANGED f g h i j x",
        "a b ONE d e f TWO h i j",
        "b c d e f g h i j",
    ]
    benchmark_df = table(spark, [(1, "a b c d e f g h i j")], ITEM_SCHEMA)
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, percent=60
    )
    assert rows(result_df, "doc_id", "n_hit") == [(0, 10), (1, 0), (2, 0)]


def test_handles_empty_tables_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "N_HIT",
        "items",
        "text_key",
        "window",
        "contaminated",
    )
    result_df = find_contamination(docs_df, table(spark, [], ITEM_SCHEMA))
    assert rows(result_df, "n_hit", "items", "contaminated") == [(0, (), False)] * len(
        EDGE_CASE_ROWS
    )
    assert_columns_preserved(result_df, "text_key", "window")
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a b c")], ITEM_SCHEMA)
        ).count()
        == 0
    )
