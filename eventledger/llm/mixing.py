"""Mix sources to target weights when a document may belong to several of them.

Spark sums document sizes per membership pattern. A min-cost flow over that small table decides how much of each pattern
is allocated to each source. A pattern's documents are then ordered by a seeded hash (``draw``), and its sources take
consecutive ranges of that order, wrapping around into another epoch where text must be repeated. Only the cutoffs at
the ends of the ranges are broadcast, so sampling does not shuffle the documents.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventledger.functions.columns import quoted
from eventledger.llm.frames import left_join_by_key, columns_except, temp_column_name
from eventledger.llm.quota_flow import (
    Source,
    compute_capped_targets,
    solve_min_cost_max_flow,
)
from eventledger.operators.running import running
from eventledger.sources import files
from eventledger.sources.ledger import create_literal_df

MAX_PATTERN_BYTES = 16 << 20

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_BYTES_PER_MEMBERSHIP = 32
_ROWS_PER_SEGMENT_BITS = 20


@dataclass(frozen=True)
class Mix:
    """The result of mixing: ``documents`` with ``copies`` and ``drawn_for``, the source each copy counts towards.

    ``sources`` has one row per ``source`` with its ``source_size``, ``target`` and allocated size (``routed``).
    """

    documents: DataFrame
    sources: DataFrame

    def expanded(self) -> DataFrame:
        """Explode the documents to one row per copy, with that copy's source in ``drawn_for``."""
        return self.documents.drop("copies").withColumn(
            "drawn_for", F.explode("drawn_for")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    *,
    sources: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Sample each document 0 to ``max_epochs`` times, splitting ``budget`` times the total size by source weight.

    ``sources`` is a column with one name or an array of names; null is treated as a regular name. ``weights`` maps names
    to weights, or is a function of the names in code-point order with null last. Sources without a weight and documents
    with an empty array are not sampled. A null or negative size counts as 0. Each target is capped at ``max_epochs``
    times its source's size and the excess is redistributed; heavily overlapping sources may together still fall short.

    A source's sample differs from its allocation by at most one document per pattern. Selection depends only on ``seed``
    and the ``identity`` columns; of several duplicate rows, as many are taken as fit. The allocation is solved on the
    submitting machine, so ``ValueError`` is raised if the patterns' names exceed ``MAX_PATTERN_BYTES``.
    """
    spark = docs.sparkSession
    source_names = F.col(quoted(sources))
    source_names = (
        source_names
        if isinstance(docs.schema[sources].dataType, ArrayType)
        else F.array(source_names)
    )
    pattern = F.to_json(
        F.array_sort(
            F.array_distinct(
                F.coalesce(source_names, F.array(F.lit(None))).cast("array<string>")
            )
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), *map(quoted, identity), pattern)

    work_dir = files.new_work_path(spark, "mix")
    with files.scratch_folder(spark, "mix") as scratch_dir:
        hash_groups = (
            docs.select(
                pattern.alias("pattern"),
                sample_hash.alias("draw"),
                size.cast("long").alias("size"),
            )
            .groupBy("pattern", "draw")
            .agg(F.expr("sum(greatest(size, 0)) AS size"), F.count("*").alias("rows"))
        )
        hash_groups = files.materialize(hash_groups, scratch_dir)
        summary, ranges = _build_sampling_plan(
            _collect_pattern_sizes(hash_groups), weights, budget, max_epochs
        )
        schema = "pattern string, turn int, source string, lap bigint, rest bigint"
        cutoffs = files.materialize(
            _compute_sampling_cutoffs(
                hash_groups, create_literal_df(spark, ranges, schema)
            ),
            work_dir,
        )

    dup_index_col = temp_column_name()
    cutoffs_col = temp_column_name()
    indexed = _with_duplicate_index(
        docs,
        sample_hash,
        cutoffs.filter("twin BETWEEN 1 AND rows - 1"),
        dup_index_col,
        work_dir,
    )
    sorted_cutoffs = F.sort_array(
        F.collect_list(
            F.struct("turn", "source", F.array("lap", "draw", "twin").alias("end"))
        )
    )
    with_cutoffs = left_join_by_key(
        indexed,
        pattern,
        F.broadcast(cutoffs.groupBy("pattern").agg(sorted_cutoffs.alias(cutoffs_col))),
        "pattern",
    )

    def find_range(epoch: Column) -> Column:
        return F.slice(
            F.filter(
                cutoffs_col,
                lambda cutoff: F.array(epoch, sample_hash, F.col(dup_index_col))
                < cutoff["end"],
            ),
            1,
            1,
        )

    assigned_sources = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_range)
    )["source"]
    sampled = with_cutoffs.select(
        *columns_except(docs, ["drawn_for", "copies"]),
        F.coalesce(assigned_sources, F.array()).alias("drawn_for"),
    )
    return Mix(
        sampled.withColumn("copies", F.size("drawn_for").cast("long")),
        create_literal_df(
            spark,
            summary,
            "source string, source_size bigint, target double, routed bigint",
        ),
    )


def _collect_pattern_sizes(hash_groups: DataFrame) -> dict[str, int]:
    patterns = hash_groups.groupBy("pattern").agg(F.sum("size"))
    estimated_bytes = (
        F.octet_length("pattern")
        + F.json_array_length("pattern") * _BYTES_PER_MEMBERSHIP
    )
    if (patterns.agg(F.sum(estimated_bytes)).first()[0] or 0) > MAX_PATTERN_BYTES:
        raise ValueError(
            "There are too many combinations of sources to give them quotas; group the sources first."
        )
    return dict(sorted(patterns.collect()))


def _build_sampling_plan(
    pattern_sizes: dict[str, int], weights: Weights, budget: float, max_epochs: int
) -> tuple[list[dict], list[dict]]:
    """Return a summary row per source and a row per range, which ends at offset ``rest`` after ``lap`` full epochs."""
    pattern_keys = {tuple(json.loads(key)): key for key in pattern_sizes}
    source_sizes = Counter()
    for pattern, key in pattern_keys.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sorted_sources) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes,
        weights,
        Fraction(budget) * sum(pattern_sizes.values()),
        max_epochs,
    )
    quotas = {source: round(targets[source]) for source in sorted_sources}
    flows = solve_min_cost_max_flow(
        {pattern: pattern_sizes[key] for pattern, key in pattern_keys.items()},
        quotas,
        max_epochs,
    )

    summary = []
    ranges = []
    pattern_offsets = defaultdict(int)
    for source_idx, source in enumerate(sorted_sources):
        allocated = sum(flows[source].values())
        target = float(targets[source])
        summary.append(
            {
                "source": source,
                "source_size": source_sizes[source],
                "target": target,
                "routed": allocated,
            }
        )
        for pattern, amount in flows[source].items():
            pattern_offsets[pattern] += amount
            epoch, offset = divmod(
                pattern_offsets[pattern], pattern_sizes[pattern_keys[pattern]]
            )
            ranges.append(
                {
                    "pattern": pattern_keys[pattern],
                    "turn": source_idx,
                    "source": source,
                    "lap": epoch,
                    "rest": offset,
                }
            )
    return summary, ranges


def _compute_sampling_cutoffs(hash_groups: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find the hash (``draw``) at which each range ends, and how many of the ``rows`` with that hash it includes."""
    # With n hash groups, each task processes about sqrt(n) rows: either one segment or one row per segment.
    segment = F.shiftright("draw", 63 - hash_groups.count().bit_length() // 2)
    running_totals = running(
        hash_groups,
        ["pattern"],
        order=["draw"],
        segment=segment,
        sums={"reached": "size"},
    )
    boundary_groups = running_totals.join(F.broadcast(ranges), "pattern").filter(
        "reached - size <= rest AND rest < reached"
    )
    included_rows_expr = "bigint(round((rest - reached + size) / size * rows)) AS twin"
    return boundary_groups.selectExpr(
        "pattern", "turn", "source", "lap", "draw", "rows", included_rows_expr
    )


def _with_duplicate_index(
    docs: DataFrame,
    sample_hash: Column,
    split_cutoffs: DataFrame,
    twin: str,
    work_dir: str,
) -> DataFrame:
    """Add the column named by ``twin``: a 0-based index among duplicate rows split by a cutoff, and 0 elsewhere."""
    split_hashes = [
        row.draw for row in split_cutoffs.select("draw").distinct().collect()
    ]
    with_default_index = docs.withColumn(twin, F.lit(0).cast("long"))
    if not split_hashes:
        return with_default_index
    # Pack the caller's columns into a struct to avoid name collisions with the helper columns.
    duplicates = docs.filter(sample_hash.isin(split_hashes)).select(
        F.struct("*").alias("row"), sample_hash.alias("draw")
    )
    duplicates = files.materialize(
        duplicates.withColumn("place", F.monotonically_increasing_id()), work_dir
    )
    segment = F.shiftright("place", _ROWS_PER_SEGMENT_BITS)
    running_counts = running(
        duplicates, ["draw"], order=["place"], segment=segment, sums={"seen": "1L"}
    )
    return with_default_index.filter(~sample_hash.isin(split_hashes)).union(
        running_counts.selectExpr("row.*", "seen - 1")
    )
