"""Tests for the generic operators against brute-force implementations and under key skew."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventledger.functions.columns import integer_divide
from eventledger.operators import joins
from eventledger.operators.fold import Fold
from eventledger.operators.graph import connected_components, page_rank
from eventledger.operators.joins import (
    filter_without_pushdown,
    build_key_filter,
    lookup_join,
    with_share,
)
from eventledger.operators.ranking import exact_percentiles, rank_descending, top_k
from eventledger.operators.running import running
from eventledger.session import settings
from tests.support import (
    assert_dataframes_equal,
    assert_same_rows,
    executed_plan,
    rows,
    table,
)


@pytest.fixture(scope="module")
def numbers(spark):
    """Return skewed data with duplicate values. Key 0 has about half the rows and key 3 has only nulls."""
    rng = random.Random(1)
    keys = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    values = [
        None if key == 3 or rng.random() < 0.4 else rng.randrange(-5, 30) * 20_000
        for key in keys
    ]
    return table(
        spark,
        zip(keys, rng.sample(range(5000), 600), values),
        "key long, position long, value long",
    )


@pytest.mark.parametrize("segment_length", [1, 97, 10**6])
def test_running_matches_single_window_for_any_segment_length(numbers, segment_length):
    actual = running(
        numbers,
        ["key"],
        segment=integer_divide("position", segment_length),
        sums={"sum": "value", "number": "1"},
        latest={"latest": "value"},
        following={"next": "position"},
        totals={"total": "value"},
    )
    window = Window.partitionBy("key").orderBy("position")
    expected = {
        "sum": F.sum("value").over(window),
        "number": F.count("*").over(window),
        "latest": F.last("value", ignorenulls=True).over(window),
        "next": F.lead("position").over(window),
        "total": F.sum("value").over(Window.partitionBy("key")),
    }
    assert_dataframes_equal(actual, numbers.withColumns(expected))


def test_running_distributes_single_key_across_partitions(spark):
    single_key_df = spark.range(20_000).selectExpr(
        "1 AS key", "id * 50 * 1000000 AS position"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            running(single_key_df, ["key"], sums={"n": "1"})
            .select(F.spark_partition_id(), "n")
            .collect()
        )
    assert (
        max(Counter(partition_id for partition_id, _ in result).values()) < 20_000 / 4
    )


def test_merged_partial_aggregates_match_full_aggregation(numbers):
    facts = numbers.selectExpr(
        "key", "position", *[f"value AS {name}" for name in "abcde"]
    )
    fold = Fold(
        ("key",),
        sums=("a",),
        least=("b",),
        greatest=("c",),
        latest=("d",),
        earliest=("e",),
    )
    partials = [
        fold.of(facts.filter(f"position % 3 = {bucket}")) for bucket in (2, 0, 1)
    ]
    assert_dataframes_equal(
        fold.merge(fold.merge(*partials[:2]), partials[2]), fold.of(facts)
    )


def test_fold_latest_and_earliest_ignore_nulls(spark):
    facts = table(
        spark, [(1, None), (2, 20), (3, 30), (4, None)], "position long, a long"
    ).selectExpr("*", "a AS b")
    assert rows(Fold((), latest=("a",), earliest=("b",)).of(facts), "a", "b") == [
        (30, 20)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    key_counts = facts.filter("payload < '8'").groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        max_row_hash = F.expr("max(xxhash64(*)) AS digest")
        actual = (
            lookup_join(facts, key_counts, ["key"], how)
            .groupBy("key")
            .agg(max_row_hash)
        )
        expected = facts.join(key_counts, "key", how).groupBy("key").agg(max_row_hash)
        assert "skew=true" in executed_plan(actual)
        assert "skew=true" not in executed_plan(expected)
        assert_dataframes_equal(actual, expected)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    ("limit", "join"), [(250, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_key_filter_returns_same_rows_for_either_join_strategy(
    spark, numbers, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = build_key_filter(
            table(spark, [(20_000,)] * 50 + [(0,), (None,)], "value long")
        )(numbers)
        assert join in executed_plan(filtered_df)
    assert_dataframes_equal(
        filtered_df, numbers.filter("value IN (0, 20000) OR value IS NULL")
    )


def test_key_filter_prevents_auto_broadcast_above_limit(spark, numbers, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    filtered_df = build_key_filter(table(spark, [(0,), (20_000,)], "value long"))(
        numbers
    )
    assert "Broadcast" not in executed_plan(filtered_df)
    assert_dataframes_equal(filtered_df, numbers.filter("value IN (0, 20000)"))


def test_key_filter_shares_broadcast_limit_across_uses(spark, numbers, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 300)
    keys_df = table(spark, [(0,), (20_000,)], "value long")
    assert "Broadcast" in executed_plan(build_key_filter(keys_df, uses=2)(numbers))
    assert "Broadcast" not in executed_plan(build_key_filter(keys_df, uses=3)(numbers))


def test_filter_without_pushdown_computes_predicate_column_once(spark):
    hashed_df = spark.range(50).selectExpr("id", "sha1(string(id)) AS digest")
    filtered_df = filter_without_pushdown(
        hashed_df, F.expr("nullif(digest < '8', false)")
    )
    assert executed_plan(filtered_df).count("sha1(") == 1
    assert_dataframes_equal(filtered_df, hashed_df.filter("digest < '8'"))


def test_with_share_handles_sum_exceeding_max_decimal_precision(spark):
    holdings = table(
        spark, [(1, "9" * 38), (1, "9" * 38), (2, "0")], "key long, text string"
    )
    shares = with_share(holdings, ["key"], "CAST(text AS decimal(38,0))", "share")
    assert rows(shares, "key", "share") == [(1, 0.5), (1, 0.5), (2, None)]


@pytest.mark.parametrize("limit_threshold", ["1000", "2"])
def test_top_k_keeps_the_first_rows_of_each_group(spark, numbers, limit_threshold):
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        actual = rows(
            top_k(numbers, ["key"], [F.desc("position")], 5, "rank"),
            "key",
            "rank",
            "position",
        )
    by_key = _group_by_key(rows(numbers, "key", "position"))
    assert actual == [
        (k, rank, pos)
        for k, group in by_key.items()
        for rank, pos in enumerate(group[:-6:-1], start=1)
    ]


def test_top_k_applies_partial_group_limit_before_shuffle(numbers):
    plan = executed_plan(top_k(numbers, ["key"], ["position"], 5, "rank"))
    assert plan.index("Exchange") < plan.index("5, Partial")


def test_rank_descending_assigns_equal_rank_to_ties(numbers):
    amounts = numbers.filter("value >= 0")
    expected = {
        "rank": F.rank()
        .over(Window.partitionBy("key").orderBy(F.desc("value")))
        .cast("long"),
        "share": F.col("value") / F.sum("value").over(Window.partitionBy("key")),
    }
    actual = rank_descending(amounts, ["key"], "value", "rank", "share")
    assert_dataframes_equal(
        actual.select(*amounts.columns, *expected), amounts.withColumns(expected)
    )


def test_percentiles_are_exact(numbers):
    percents, expected = (1, 50, 90, 99, 100), []
    for key, values in _group_by_key(rows(numbers, "key", "value")).items():
        non_null = [value for value in values if value is not None]
        percentiles = [
            non_null[math.ceil(pct * len(non_null) / 100) - 1] if non_null else None
            for pct in percents
        ]
        expected.append((key, len(values), len(non_null), *percentiles))
    assert rows(exact_percentiles(numbers, ["key"], "value", percents)) == expected


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    rng = random.Random(2)
    nodes = [f"{node_id:04d}" for node_id in rng.sample(range(10_000), 500)]
    path = nodes[:120]
    star = nodes[120:300]
    other_nodes = nodes[300:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star),
        ("solo", "solo"),
    ]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(110)
    ] * 2

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    actual = connected_components(table(spark, edges, "a string, b string"))
    assert rows(actual) == sorted(
        (node, component) for node, component in labels.items() if node != component
    )


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(3)
    graphs = {
        1: [(f"n{rng.randrange(12)}", f"n{rng.randrange(20)}") for _ in range(60)],
        2: [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b")],
        3: [("a", "b")],
    }
    expected = []
    for graph_id, edges in graphs.items():
        nodes, out_degree = {node for edge in edges for node in edge}, Counter(
            source for source, _ in edges
        )
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(15):
            contribs = dict.fromkeys(
                nodes,
                sum(scores[node] for node in nodes if not out_degree[node])
                / len(nodes),
            )
            for source, target in edges:
                contribs[target] += scores[source] / out_degree[source]
            scores = {node: 0.15 / len(nodes) + 0.85 * contribs[node] for node in nodes}
        expected += [(graph_id, node, score) for node, score in scores.items()]

    edges = [
        (graph_id, *edge)
        for graph_id, graph_edges in graphs.items()
        for edge in graph_edges
    ]
    actual = page_rank(
        table(spark, edges, "graph long, source string, target string"), ["graph"], 15
    )
    assert_same_rows(actual.collect(), expected)


def _group_by_key(pairs: list[tuple]) -> dict[int, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
