"""Iterative graph algorithms built from joins and aggregations, without collecting any node's adjacency list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.operators.joins import lookup_join, union_all
from eventledger.sources import files

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with ``component``, the smallest node in its component.

    The smallest node itself is omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star. The number
    of edges never grows, and a path of n nodes takes about log n iterations.
    """
    spark = edges.sparkSession

    def get_min_neighbours(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy(F.col("high").alias(node_col)).agg(
            F.min("low").alias("least")
        )

    with files.scratch_folder(spark, "components") as scratch_dir:
        oriented = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        current_edges, changed = (
            files.materialize(oriented.distinct(), scratch_dir),
            True,
        )
        while changed:
            # Large star: replace each edge's lower endpoint with that node's smallest neighbour.
            large_star = lookup_join(
                current_edges, get_min_neighbours(current_edges, "low"), ["low"], "left"
            ).selectExpr(
                "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
            )
            # Small star: keep only each node's smallest neighbour, and connect its other lower neighbours to that one.
            small_star = lookup_join(
                large_star, get_min_neighbours(large_star, "high"), ["high"]
            ).selectExpr(
                "if(low = least, high, low) AS high",
                "least AS low",
                "moved OR low <> least AS moved",
            )
            deduplicated = small_star.groupBy("high", "low").agg(
                F.max("moved").alias("moved")
            )
            current_edges, changed = files.materialize_and_check_flag(
                deduplicated, scratch_dir, "moved"
            )
        components = current_edges.selectExpr("high AS node", "low AS component")
        return files.materialize(components, files.new_work_path(spark, "components"))


def page_rank(
    edges: DataFrame, graph_key: Sequence[str], iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` per graph, running a fixed number of iterations from uniform scores.

    ``edges`` must have non-null ``source`` and ``target`` columns; duplicate edges add weight. A dangling node (one
    without outgoing edges) distributes its score across all nodes of its graph, so each graph's scores sum to 1.
    Numeric node IDs are assigned once and materialized, so the iterations shuffle only numbers.
    """
    spark = edges.sparkSession
    contribution = f"share * ({damping}D * score + if(from_pool, 1 - {damping}D, 0))"
    with files.scratch_folder(spark, "page-rank") as scratch_dir:
        weighted_edges = files.materialize(
            edges.groupBy(*graph_key, "source", "target").count(), scratch_dir
        )
        nodes = files.materialize(
            _assign_node_ids(weighted_edges, graph_key), scratch_dir
        )
        transitions = files.materialize(
            _build_transitions(weighted_edges, nodes, graph_key), scratch_dir
        )

        scores = transitions.filter("from_pool").selectExpr(
            "target_id AS id", "share AS score"
        )
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                scores = files.materialize(scores, scratch_dir)
            by_target = lookup_join(transitions, scores, ["id"]).groupBy(
                F.col("target_id").alias("id")
            )
            scores = by_target.agg(F.expr(f"sum({contribution}) AS score"))

        ranked = nodes.join(scores, "id").select(*graph_key, "node", "score")
        return files.materialize(ranked, files.new_work_path(spark, "page-rank"))


def _assign_node_ids(weighted_edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    endpoints = weighted_edges.selectExpr(
        *graph_key, "stack(2, source, count, target, 0L) AS (node, weight)"
    )
    nodes = endpoints.groupBy(*graph_key, "node").agg(F.sum("weight").alias("outgoing"))
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _build_transitions(
    weighted_edges: DataFrame, nodes: DataFrame, graph_key: Sequence[str]
) -> DataFrame:
    """Build the transition table: the ``share`` of its score that node ``id`` contributes to ``target_id``.

    Each graph gets a virtual ``pool`` node that handles all uniformly distributed score. It links to every node and
    receives a copy of each contribution to a dangling node, so its score always equals the dangling nodes' total.
    Each iteration then needs only one join and one aggregation, with no separate pass for a per-graph total.
    """
    pools = nodes.groupBy(*graph_key).agg(
        F.expr("-1 - min(id) AS pool"),
        F.expr("count(*) AS size"),
        F.expr("count_if(outgoing = 0) AS dead_ends"),
    )
    sources = nodes.withColumnRenamed("node", "source")
    targets = lookup_join(nodes, pools, graph_key).selectExpr(
        *graph_key,
        "node AS target",
        "id AS target_id",
        "outgoing = 0 AS is_dead_end",
        "pool",
        "size",
    )
    joined = lookup_join(
        lookup_join(weighted_edges, sources, [*graph_key, "source"]),
        targets,
        [*graph_key, "target"],
    )
    with_pool_copies = "explode(if(is_dead_end, array(target_id, pool), array(target_id))) AS target_id"
    return union_all(
        [
            joined.selectExpr(
                "id",
                with_pool_copies,
                "count / outgoing AS share",
                "false AS from_pool",
            ),
            targets.selectExpr(
                "pool AS id", "target_id", "1 / size AS share", "true AS from_pool"
            ),
            pools.selectExpr(
                "pool AS id",
                "pool AS target_id",
                "dead_ends / size AS share",
                "true AS from_pool",
            ),
        ]
    )
