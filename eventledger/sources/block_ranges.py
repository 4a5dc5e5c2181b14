"""Block range filters that limit table scans through partition pruning and predicate pushdown."""

import sys
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored events are partitioned by chain and block bucket. Within a partition, Parquet statistics enable data skipping.
BUCKET = "block_bucket"
BLOCKS_PER_BUCKET = 1 << 22
BLOCKS_PER_CELL = 1 << 10

_CELL_WIDTHS = (BLOCKS_PER_CELL, BLOCKS_PER_CELL << 6, BLOCKS_PER_CELL << 12)
_MAX_CELLS = 20_000
_MAX_CHAINS = 256
_RANGES_PER_CHAIN = 8
_MIN_GAP_FRACTION = 1 / 16


@dataclass(frozen=True)
class BlockRanges:
    """Inclusive ``(chain_id, first_block, last_block)`` ranges. ``spans=None`` matches all blocks on all chains."""

    spans: tuple[tuple[int, int, int], ...] | None = None

    @classmethod
    def between(cls, bounds_by_chain: Mapping[int, tuple[int, int]]) -> Self:
        """Create one inclusive range for each given chain."""
        return cls(
            tuple(
                (chain_id, first, last)
                for chain_id, (first, last) in bounds_by_chain.items()
            )
        )

    @classmethod
    def since(cls, first_blocks: Mapping[int, int]) -> Self:
        """Create an open-ended range for each chain, starting at the given block."""
        return cls.between(
            {chain_id: (first, sys.maxsize) for chain_id, first in first_blocks.items()}
        )

    @classmethod
    def onward(cls, df: DataFrame, block_col: str) -> Self:
        """Create an open-ended range for each chain in ``df``, starting at its minimum ``block_col`` value."""
        return cls.since(
            dict(df.groupBy("chain_id").agg(F.min(block_col)).dropna().collect())
        )

    @classmethod
    def around(cls, df: DataFrame) -> Self:
        """Cover the blocks in ``df`` with a few cell-aligned ranges, so that a single outlier adds only one cell.

        The more scattered the rows are, the more extra blocks the ranges include. Every input block is always covered.
        """
        for width in _CELL_WIDTHS:
            cells_df = (
                df.selectExpr("chain_id", f"block_number - pmod(block_number, {width})")
                .dropna()
                .distinct()
            )
            starts_by_chain = defaultdict(list)
            for chain_id, start in sorted(cells := cells_df.take(_MAX_CELLS + 1)):
                starts_by_chain[chain_id].append(start)
            if len(cells) <= _MAX_CELLS and len(starts_by_chain) <= _MAX_CHAINS:
                return cls(
                    tuple(
                        (chain, *bounds)
                        for chain, starts in starts_by_chain.items()
                        for bounds in _compute_covering_ranges(starts, width)
                    )
                )
        return cls()

    def condition(self, block_col: str = "block_number", unit: int = 1) -> Column:
        """Build a predicate for rows within the ranges, where ``block_col`` is measured in steps of ``unit`` blocks."""
        if self.spans is None:
            return F.lit(True)
        ranges = sorted(
            {
                (chain_id, first // unit, last // unit)
                for chain_id, first, last in self.spans
            }
        )
        predicates = (
            f"chain_id = {chain_id} AND {block_col} BETWEEN {first} AND {last}"
            for chain_id, first, last in ranges
        )
        return F.expr(" OR ".join(predicates) or "false")

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the ranges, using predicates that support partition pruning and Parquet pushdown."""
        if self.spans is None:
            return df
        df = df.filter(self.condition())
        return (
            df.filter(self.condition(BUCKET, BLOCKS_PER_BUCKET))
            if BUCKET in df.columns
            else df
        )


ALL_BLOCKS = BlockRanges()


def get_cell_start(block_col: str = "block_number") -> Column:
    """Round a block number down to the start of its cell, a fixed interval of ``BLOCKS_PER_CELL`` blocks."""
    return F.expr(f"{block_col} - pmod({block_col}, {BLOCKS_PER_CELL})")


def _compute_covering_ranges(starts: list[int], width: int) -> list[tuple[int, int]]:
    """Merge sorted cells into inclusive ranges, excluding only the widest gaps.

    Each range adds a predicate to evaluate on every scanned row, so a gap is excluded only if it makes up at least
    ``_MIN_GAP_FRACTION`` of the blocks still covered.
    """
    gaps = [
        (start + width, next_start)
        for start, next_start in pairwise(starts)
        if start + width < next_start
    ]
    bounds, covered_blocks = [starts[0], starts[-1] + width], starts[
        -1
    ] + width - starts[0]
    for gap_start, gap_end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _RANGES_PER_CHAIN - 1
    ]:
        if gap_end - gap_start < covered_blocks * _MIN_GAP_FRACTION:
            break
        bounds += [gap_start, gap_end]
        covered_blocks -= gap_end - gap_start
    bounds.sort()
    return [(start, end - 1) for start, end in zip(bounds[::2], bounds[1::2])]
