"""Group near-duplicate documents with an exact Jaccard similarity join over word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the OR of many bitmaps has every bit set. Spark first
partitions the sets into small groups without losing any match, and trees are built and joined within each group:

1. Identical texts are deduplicated into one *node*.
2. A node is pruned if too few of its shingles occur anywhere else. This removes most nodes.
3. Prefix filtering: two similar sets share one of their rarest shingles. Each shingle maps to a *bucket* (``hood``),
   identified by the smallest node that contains it, and a node is assigned to the buckets of its rarest shingles.
4. Large buckets are split into blocks of bounded size. A task joins one pair of blocks, a *tile*, and returns one row
   per matched node rather than one per matching pair, or *link*.
5. The connected components of those rows are the near-duplicate groups.

A very large group of near duplicates does not need all its tiles. Each block is first joined with block 0, which
connects most of the group, and only the remaining nodes are compared with all others. Counting links needs every tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.frames import (
    left_join_by_key,
    fingerprint,
    sanitize_text,
    temp_column_name,
)
from eventledger.llm.shingle_sets import (
    CONSISTENT_RETRIES,
    compute_owner_hashes,
    compute_shared_shingle_bounds,
    build_shingle_sets,
)
from eventledger.llm.signature_tree import Signatures, build_bitmaps
from eventledger.llm.words import WHITESPACE_WORD_RULE, to_list_array
from eventledger.llm.workers import with_arrow_columns
from eventledger.operators.graph import connected_components
from eventledger.operators.joins import build_key_filter, lookup_join
from eventledger.session import settings
from eventledger.sources import files

_NODES_PER_BLOCK = 1024
# Each step materializes its result, so its shuffle files can be deleted afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that links two documents if their shingle sets have ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. A null text or one without words has no shingles and matches nothing, not even its duplicates.
    ``block_shingles`` bounds memory use per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    key: str = "doc_id"
    text: str = "text"
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )

    def groups(self, docs: DataFrame, *, count_links: bool = False) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest key in the row's connected component.

        Null keys are ignored, so ``component_id`` is null only if every key in the group is null. With ``count_links``,
        also add ``n_links``: the number of other rows that match the row, including exact duplicates.
        """
        text_groups = self._text_facts(docs, count_links).drop(
            "leads", *([] if count_links else ["n_links"])
        )
        row_key_col = temp_column_name()
        keyed = docs.withColumn(row_key_col, F.col(quoted(self.key)))
        grouped = left_join_by_key(
            keyed, fingerprint(sanitize_text(self.text)), text_groups, "text_key"
        )
        return grouped.withColumn(
            "component_id", F.expr(f"if(n_shingles = 0, {row_key_col}, component_id)")
        ).drop(row_key_col)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest key (nulls last). Rows without words are all kept."""
        text = sanitize_text(self.text)
        text_key_col = temp_column_name()
        rank_col = temp_column_name()
        duplicate_keys = (
            self._text_facts(docs, False)
            .filter("NOT leads")
            .select(F.col("text_key").alias(text_key_col))
        )
        has_words = text.rlike(WHITESPACE_WORD_RULE.pattern)
        # Spark deduplicates texts within each input task before the shuffle for this window.
        dedup_window = Window.partitionBy(text_key_col).orderBy(
            F.col(quoted(self.key)).asc_nulls_last()
        )
        keyed = docs.filter(has_words).withColumn(text_key_col, fingerprint(text))
        ranked = keyed.withColumn(rank_col, F.row_number().over(dedup_window))
        deduplicated = (
            ranked.filter(F.col(rank_col) == 1)
            .join(duplicate_keys, text_key_col, "left_anti")
            .drop(text_key_col, rank_col)
        )
        return deduplicated.union(docs.filter(~has_words))

    def _text_facts(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Materialize the result columns for each distinct text. ``leads`` marks each group's representative."""
        spark = docs.sparkSession
        docs = docs.select(
            F.col(quoted(self.key)).alias("key"), sanitize_text(self.text).alias("text")
        )
        with settings(spark, _SHUFFLE_CLEANUP_CONF), files.scratch_folder(
            spark, "jaccard-join"
        ) as scratch_dir:
            texts = files.materialize(self._distinct_texts(docs), scratch_dir)
            nodes = self._nodes(docs, texts, scratch_dir)
            members = files.materialize(self._members(nodes, scratch_dir), scratch_dir)
            links = (self._all_links if count_links else self._connecting_links)(
                members, nodes, scratch_dir
            )
            return files.materialize(
                _assign_component_ids(texts, nodes, links),
                files.new_work_path(spark, "jaccard-groups"),
            )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        def compute_sizes_and_hashes(texts: pa.Array) -> list[np.ndarray]:
            return [
                build_shingle_sets(texts, self.shingle_words)[1],
                compute_owner_hashes(texts),
            ]

        with_sizes = with_arrow_columns(
            docs, F.col("text"), compute_sizes_and_hashes, "size bigint, owner bigint"
        )
        by_text = with_sizes.groupBy(
            fingerprint(F.col("text")).alias("text_key"), "size", "owner"
        )
        return by_text.agg(F.min("key").alias("key"), F.count("*").alias("copies"))

    def _nodes(self, docs: DataFrame, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the texts that share enough shingles to be match candidates, with ``shingles`` and a ``node`` ID."""
        total_shingles = texts.selectExpr("coalesce(sum(size * copies), 0)").first()[0]
        bounds = compute_shared_shingle_bounds(
            docs, F.col("text"), self.shingle_words, total_shingles
        )
        candidates = texts.join(bounds, "owner").filter(
            f"size > 0 AND 100 * shared >= {self.percent} * size"
        )
        with settings(docs.sparkSession, CONSISTENT_RETRIES):
            candidates = files.materialize(
                candidates.drop("owner", "shared"), scratch_dir
            )

        def compute_shingles(batch: pa.Array) -> list[pa.Array]:
            return [to_list_array(*build_shingle_sets(batch, self.shingle_words))]

        keyed = docs.select(fingerprint(F.col("text")).alias("text_key"), "text")
        candidate_texts = (
            build_key_filter(candidates.select("text_key"))(keyed)
            .dropDuplicates(["text_key"])
            .join(candidates, "text_key")
        )
        shingle_sets = with_arrow_columns(
            candidate_texts, F.col("text"), compute_shingles, "shingles array<bigint>"
        ).drop("text")
        return files.materialize(
            shingle_sets.withColumn("node", F.monotonically_increasing_id()),
            scratch_dir,
        )

    def _members(self, nodes: DataFrame, scratch_dir: str) -> DataFrame:
        """Assign each ``node`` to the buckets (``hood``) of its rarest shingles, using prefix filtering.

        Shingles are ordered by frequency and bucket. In both sets of a matching pair, the rest of the intersection
        follows the first common shingle. A shingle is therefore needed only if enough shared ones remain from it on.
        """
        postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("frequency"), F.min("node").alias("hood")
        )
        shared_shingles = files.materialize(
            shingle_stats.filter("frequency > 1"), scratch_dir
        )
        shared_counts = (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "size", "frequency", "hood")
            .count()
        )
        suffix_window = Window.partitionBy("node").orderBy(
            F.desc("frequency"), F.desc("hood")
        )
        suffix_counts = shared_counts.withColumn(
            "remaining", F.sum("count").over(suffix_window)
        )
        return (
            suffix_counts.filter(f"100 * remaining >= {self.percent} * size")
            .select("hood", "node", "size")
            .distinct()
        )

    def _all_links(
        self, members: DataFrame, nodes: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Join every pair of blocks. A pair of nodes that shares several buckets is counted only in the first."""
        preceding_window = (
            Window.partitionBy("node")
            .orderBy("hood")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        unresolved = members.withColumns(
            {
                "earlier": F.collect_list("hood").over(preceding_window),
                "settled": F.lit(False),
            }
        )
        return files.materialize(
            self._join_tiles(_with_partner_blocks(self._in_blocks(unresolved)), nodes),
            scratch_dir,
        )

    def _connecting_links(
        self, members: DataFrame, nodes: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Join every block with block 0, then compare the remaining pairs, skipping those the first pass connected."""
        members = members.withColumn("earlier", F.array().cast("array<bigint>"))
        block_members = files.materialize(
            self._in_blocks(members.withColumn("settled", F.lit(False))), scratch_dir
        )
        partners = F.expr(
            "if(block > 0 OR blocks = 1, array(0L), sequence(1, blocks - 1))"
        )
        first_pass_members = block_members.withColumn("partners", partners)
        first_pass_links = files.materialize(
            self._join_tiles(first_pass_members, nodes, within_blocks=True), scratch_dir
        )

        remaining = block_members.filter("block > 0 AND blocks > 2").select(
            members.columns
        )
        if remaining.isEmpty():
            return first_pass_links
        anchor_counts = first_pass_links.groupBy("hood", "anchor").count()
        top_anchors = anchor_counts.groupBy("hood").agg(
            F.expr("max_by(anchor, struct(count, anchor)) AS anchor")
        )
        resolved = (
            lookup_join(first_pass_links, top_anchors, ["hood", "anchor"])
            .selectExpr("hood", "node", "true AS settled")
            .distinct()
        )
        remaining = files.materialize(
            remaining.join(resolved, ["hood", "node"], "left").fillna(
                {"settled": False}
            ),
            scratch_dir,
        )
        return first_pass_links.union(
            files.materialize(
                self._join_tiles(
                    _with_partner_blocks(self._in_blocks(remaining)), nodes
                ),
                scratch_dir,
            )
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash each member into a ``block`` out of ``blocks``. The first ``open_blocks`` hold those not ``settled``."""
        load_expr = (
            f"least(greatest(size / {self.block_shingles}, 1 / {_NODES_PER_BLOCK}), 1)"
        )
        block_counts = members.groupBy("hood").agg(
            F.expr(f"ceil(sum(if(settled, 0, {load_expr}))) AS open_blocks"),
            F.expr(f"ceil(sum(if(settled, {load_expr}, 0))) AS settled_blocks"),
            F.count("*").alias("members"),
        )
        block_expr = "if(settled, open_blocks + pmod(xxhash64(node), settled_blocks), pmod(xxhash64(node), open_blocks))"
        return lookup_join(
            members, block_counts.filter("members > 1 AND open_blocks > 0"), ["hood"]
        ).selectExpr(
            *members.columns,
            "open_blocks",
            "open_blocks + settled_blocks AS blocks",
            f"{block_expr} AS block",
        )

    def _join_tiles(
        self, members: DataFrame, nodes: DataFrame, *, within_blocks: bool = False
    ) -> DataFrame:
        """Join each member's block with its ``partners``. With ``within_blocks``, also self-join both blocks of a tile.

        Return one row per matched ``node`` and tile, with its number of ``links`` in that tile and its ``anchor``, the
        first node of its connected component within the tile.
        """

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
            adjacency = _build_adjacency_matrix(tile, self.percent, within_blocks)
            anchors = tile["node"].to_numpy()[_find_component_roots(adjacency)]
            link_counts = adjacency @ tile["copies"].to_numpy()
            result = pa.table(
                {
                    "hood": tile["hood"],
                    "node": tile["node"],
                    "anchor": anchors,
                    "links": link_counts,
                }
            )
            return result.filter(link_counts > 0)

        tile_key_exprs = [
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        ]
        return (
            members.join(nodes.select("node", "copies", "shingles"), "node")
            .withColumn("partner", F.explode("partners"))
            .selectExpr(
                "hood",
                *tile_key_exprs,
                "block",
                "node",
                "copies",
                "earlier",
                "shingles",
            )
            .groupBy("hood", "low", "high")
            .applyInArrow(
                join_tile, "hood bigint, node bigint, anchor bigint, links bigint"
            )
        )


def _with_partner_blocks(block_members: DataFrame) -> DataFrame:
    """Add ``partners``, the blocks to join with: only the open blocks for ``settled`` members, otherwise all blocks."""
    return block_members.withColumn(
        "partners", F.expr("sequence(0, if(settled, open_blocks, blocks) - 1)")
    )


def _build_adjacency_matrix(
    tile: pa.Table, percent: int, within_blocks: bool
) -> np.ndarray:
    """Build the adjacency matrix of a tile sorted by block, excluding pairs that share an earlier bucket."""
    signatures = Signatures(tile["shingles"].combine_chunks())
    earlier_buckets = build_bitmaps(tile["earlier"].combine_chunks())
    rows = np.arange(len(tile))
    blocks = tile["block"].to_numpy()
    adjacency = np.zeros((len(rows), len(rows)), bool)
    if within_blocks or tile["low"][0] == tile["high"][0]:
        left = right = signatures.tree(rows)
    elif blocks[0] != blocks[-1]:
        left = signatures.tree(rows[blocks == blocks[0]])
        right = signatures.tree(rows[blocks != blocks[0]])
    else:
        return adjacency
    for src, dst in signatures.links(left, right, percent):
        adjacency[src, dst] = adjacency[dst, src] = ~(
            earlier_buckets[src] & earlier_buckets[dst]
        ).any(axis=1)
    return adjacency


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        start = unvisited.argmax()
        frontier = np.array([start])
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _assign_component_ids(
    texts: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.selectExpr("node AS a", "anchor AS b"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.select("node", "text_key", "key")
        .join(link_counts, "node")
        .join(components, "node", "left")
    )
    linked_nodes = linked_nodes.withColumn("component", F.coalesce("component", "node"))
    representatives = linked_nodes.groupBy("component").agg(
        F.expr("min(struct(key IS NULL AS is_last, key, text_key)) AS leader")
    )
    assignments = lookup_join(linked_nodes, representatives, ["component"]).select(
        "text_key", "leader", "links"
    )
    return texts.join(assignments, "text_key", "left").selectExpr(
        "text_key",
        "size AS n_shingles",
        "coalesce(leader.key, key) AS component_id",
        "if(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        "coalesce(leader.text_key = text_key, true) AS leads",
    )
