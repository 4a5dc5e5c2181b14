"""Tests that sketch estimates are close to exact results and that address rank scores sum to one."""

import datetime
import math
from collections import defaultdict

import pytest

from eventledger.analytics import estimates, queries
from eventledger.functions.amounts import parse_amount
from eventledger.functions.calendar import utc_day
from eventledger.functions.events import ZERO_ADDRESS
from eventledger.sources.ledger import Ledger
from tests.builders import Events
from tests.support import rows


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy_dir, data_root) -> str:
    return messy_dir if request.param == "messy" else str(data_root / request.param)


def test_active_address_estimates_are_within_five_percent(spark, folder):
    active_addresses = defaultdict(set)
    transfers_df = Ledger.read(spark, folder).token_transfers
    for chain_id, day, *addresses in rows(
        transfers_df, "chain_id", utc_day(), "from_address", "to_address"
    ):
        active_addresses[chain_id, day] |= set(addresses) - {ZERO_ADDRESS}

    estimated = rows(queries.approx_active_addresses(spark, folder))
    assert [row[:2] for row in estimated] == sorted(active_addresses)
    for chain_id, day, *counts in estimated:
        for window_days, count in zip((1, 7, 10**4), counts):
            daily_sets = [
                seen
                for (chain, date), seen in active_addresses.items()
                if chain == chain_id and 0 <= (day - date).days < window_days
            ]
            assert count == pytest.approx(
                len(set().union(*daily_sets)), rel=0.05, abs=2
            )


def test_sketches_estimate_arbitrary_date_range_at_high_cardinality(spark):
    transfers_df = spark.range(300_000).selectExpr(
        "1L AS chain_id",
        "'token' AS address",
        "id AS block_timestamp",
        "'hub' AS from_address",
        "string(id) AS to_address",
    )
    sketches_df = estimates.daily_address_sketches(
        Ledger.of(token_transfers=transfers_df)
    )
    estimate_df = estimates.estimate_active_addresses_between(
        sketches_df, datetime.date(1970, 1, 2), datetime.date(1970, 1, 3)
    )
    assert estimate_df.first().active == pytest.approx(2 * 86_400, rel=0.05)


def test_day_with_only_zero_address_has_zero_counts(spark):
    ledger = Events().transfer((1, 0), ZERO_ADDRESS, ZERO_ADDRESS).ledger(spark)
    assert rows(estimates.active_addresses(estimates.daily_address_sketches(ledger)))[
        0
    ][2:] == (0, 0, 0)


def test_fill_quantile_rank_error_is_within_half_a_percent(spark, folder):
    fills_df = Ledger.read(spark, folder).vault_events.filter(
        "event_name = 'FastFilled'"
    )
    fill_sizes = defaultdict(list)
    for size, chain_id, vault in rows(
        fills_df.select(parse_amount("input_amount"), "chain_id", "address").dropna()
    ):
        fill_sizes[chain_id, vault].append(float(size))
        fill_sizes[chain_id, "all"].append(float(size))

    estimated = rows(queries.approx_fill_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == sorted(
        (*key, len(values)) for key, values in fill_sizes.items()
    )
    for chain_id, vault, count, *quantiles in estimated:
        for q, value in zip(estimates.FILL_QUANTILES.values(), quantiles):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                fill_sizes[chain_id, vault][min_rank - 1]
                <= value
                <= fill_sizes[chain_id, vault][max_rank - 1]
            )


def test_address_ranks_cover_connected_addresses_and_sum_to_one(spark, messy_dir):
    transfers = rows(
        Ledger.read(spark, messy_dir).token_transfers,
        "chain_id",
        "from_address",
        "to_address",
    )
    vertices = {
        (chain, account)
        for chain, *addresses in transfers
        if len(set(addresses) - {ZERO_ADDRESS}) == 2
        for account in addresses
    }
    ranks = rows(queries.address_rank(spark, messy_dir))
    assert [row[:2] for row in ranks] == sorted(vertices)
    for chain_id in {chain for chain, _ in vertices}:
        assert sum(
            score for chain, _, score in ranks if chain == chain_id
        ) == pytest.approx(1)
