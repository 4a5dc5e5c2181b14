"""Test near-duplicate groups and link counts against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventledger.llm.jaccard_join import JaccardJoin
from eventledger.llm.signature_tree import Signatures
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    """Build a corpus with a loose near-duplicate cluster, a transitive chain, shared boilerplate, pairs at the threshold and edge cases."""
    chain = random_text(3, 200).split()
    boilerplate = random_text(4, 40)
    texts = [
        apply_random_edits(random_text(2, 100), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{boilerplate} {random_text(seed, seed % 12)}" for seed in range(100, 160)
    ]
    texts += [
        random_text(5, 104),
        random_text(5, 84),
        random_text(6, 104),
        random_text(6, 83),
        random_text(1, 59_000),
        random_text(1, 59_000).upper(),
    ]
    texts += [
        random_text(seed, 6 + seed % 40, vocabulary=2) for seed in range(200, 280)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_signature_trees_find_exactly_the_similar_pairs_and_prune_the_rest(percent):
    rng = random.Random(percent)
    sets = [
        {100 * (n % 8) + token for token in rng.sample(range(12), rng.randint(1, 12))}
        for n in range(512)
    ]
    signatures = Signatures(pa.array(map(list, sets)))
    tree = signatures.tree(np.arange(len(sets)))
    batches = list(signatures.links(tree, tree, percent))
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )
    assert len(batches) < 16 * 17 // 2


@pytest.mark.parametrize(
    "join", [JaccardJoin(block_shingles=1500), JaccardJoin(shingle_words=2, percent=55)]
)
def test_groups_and_link_counts_match_brute_force(spark, join):
    groups_df = join.groups(documents(spark, make_corpus()), count_links=True)
    expected = brute_force.cluster_near_duplicates(
        make_corpus(), join.shingle_words, join.percent
    )
    assert_same_rows(
        rows(groups_df, "doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_skipping_connected_pairs_preserves_groups(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_corpus()),
        "Component_ID",
        "text_key",
        "size",
        "leads",
        "n_links",
    )
    groups_df = JaccardJoin(block_shingles=600).groups(docs_df)
    expected = [row[:3] for row in brute_force.cluster_near_duplicates(make_corpus())]
    assert_same_rows(rows(groups_df, "doc_id", "n_shingles", "component_id"), expected)
    assert_columns_preserved(groups_df, "text_key", "size", "leads", "n_links")


def test_tile_count_is_linear_for_large_near_duplicate_group(spark):
    original_join_tiles = JaccardJoin._join_tiles
    tile_stats = []

    def spy_join_tiles(self, members, nodes, **options):
        tile_stats.append(
            members.agg(
                F.count("*"), F.coalesce(F.sum(F.size("partners")), F.lit(0))
            ).first()
        )
        return original_join_tiles(self, members, nodes, **options)

    docs_df = documents(
        spark,
        [(key, apply_random_edits(random_text(2, 200), key, 1)) for key in range(600)],
    )
    with mock.patch.object(JaccardJoin, "_join_tiles", spy_join_tiles):
        assert rows(
            JaccardJoin(block_shingles=4000)
            .groups(docs_df)
            .select("component_id")
            .distinct()
        ) == [(0,)]
    assert (
        sum(num_assignments for _, num_assignments in tile_stats) < 3 * tile_stats[0][0]
    )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    base = random_text(9, 200)
    records = [
        (None, apply_random_edits(base, 1, 1)),
        (8, base),
        (5, apply_random_edits(base, 2, 1)),
        (5, apply_random_edits(base, 3, 1)),
        (9, base),
    ]
    records += [
        (3, "short"),
        (3, "short"),
        (4, "SHORT "),
        (None, "keyless"),
        (None, "keyless"),
        (6, ""),
        (7, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, records), "text_key", "leads")
    deduplicated_df = JaccardJoin().drop_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == [(None,), (3,), (5,), (6,), (7,), (7,)]
    assert_columns_preserved(deduplicated_df, "text_key", "leads")


def test_empty_table_has_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0
