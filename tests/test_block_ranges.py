"""Tests that block ranges cover every block in a sparse set without needing too many range predicates."""

import random

import pytest

from eventledger.sources.block_ranges import BLOCKS_PER_CELL, BlockRanges
from tests.support import assert_dataframes_equal, table

SCHEMA = "chain_id bigint, block_number bigint"


def test_merges_small_gaps_and_preserves_large_gaps_despite_outlier(spark):
    cells = [*range(0, 101, 2), 200, 1_000_000]
    ranges = BlockRanges.around(
        table(spark, [(1, cell * BLOCKS_PER_CELL) for cell in cells], SCHEMA)
    )
    cell_ranges = [
        (first // BLOCKS_PER_CELL, last // BLOCKS_PER_CELL)
        for _, first, last in ranges.spans
    ]
    assert cell_ranges == [(0, 100), (200, 200), (1_000_000, 1_000_000)]


@pytest.mark.parametrize("count", [0, 1, 30, 500])
def test_ranges_cover_all_blocks(spark, count):
    rng = random.Random(count)
    blocks_df = table(
        spark,
        [(rng.randrange(3), int(2 ** rng.uniform(0, 40))) for _ in range(count)],
        SCHEMA,
    )
    assert_dataframes_equal(BlockRanges.around(blocks_df).select(blocks_df), blocks_df)
