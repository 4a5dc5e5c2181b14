"""Tests for building, extending, repairing and sealing a stored index.

All logs are synthetic, and some are deliberately corrupted.
"""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from eventledger.index import intake, routing, sealing
from eventledger.index.store import EventIndex
from eventledger.sources.table_set import TableSet
from tests.builders import (
    FACTORY,
    MANIFEST,
    RECEIVER,
    RECEIVER_2,
    ROUTER,
    Events,
    Logs,
    address,
    hash32,
    write_table,
)
from tests.support import (
    assert_dataframes_equal,
    executed_plan,
    rows,
    stopped_before_publishing,
    table,
)

X, Y, Z = map(address, (0xB1, 0xB2, 0xB3))
DEPOSITS = "liquidity_vault__deposit"


def get_indexed_blocks(index: EventIndex) -> list[int]:
    return [block for (block,) in rows(index.locations(), "block_number")]


def test_raw_payloads_are_shuffled_once(spark):
    chain = Logs()
    chain.intent((20, 0), hash32())
    decoded_df = routing.decode(
        *chain.frames(spark),
        MANIFEST,
        [MANIFEST.tables["intent_router__intent_created"]]
    )
    assert executed_plan(decoded_df).count("Exchange hashpartitioning") == 1


def test_snapshot_reads_each_block_from_one_store_up_to_chain_tip(spark):
    sealed_df = table(
        spark, [(1, 4), (1, 5), (1, 6), (9, 1)], "chain_id long, block_number long"
    )
    hot_df = table(
        spark,
        [(1, 5), (1, 6), (1, 7), (1, 8), (9, 2)],
        "chain_id long, block_number long",
    )
    snapshot_df = sealing.build_snapshot(
        sealed_df, hot_df, Events().head(tip=7, finalized=5).ledger(spark).chain_heads
    )
    assert rows(snapshot_df) == [
        (1, 4, "sealed", 7, 5),
        (1, 5, "sealed", 7, 5),
        (1, 6, "hot", 7, 5),
        (1, 7, "hot", 7, 5),
    ]


def test_sealing_moves_finalized_rows_exactly_once(spark, tmp_path):
    events = Events()
    for chain_id, block in ((1, 5), (1, 10), (1, 11), (9, 1)):
        events.vault((block, 0), X, "Deposit", assets="1", chain_id=chain_id)
    events_df = events.ledger(spark).vault_events
    tables = TableSet(spark, str(tmp_path))
    with tables.draft() as draft:
        draft.append(sealing.SEALED, events_df.filter("block_number = 5"))
        draft.append(sealing.HOT, events_df.filter("block_number <> 5"))
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(tables.folders(sealing.SEALED)[0]).iterdir()
    }

    def seal(finalized_block: int) -> list[tuple]:
        return rows(
            sealing.seal_finalized_events(
                tables,
                Events().head(finalized=finalized_block).ledger(spark).chain_heads,
            ),
            "block_number",
        )

    with stopped_before_publishing():
        seal(10)
    assert [seal(10), seal(10), seal(7)] == [[(10,)], [], []]
    assert rows(tables.read(sealing.HOT), "chain_id", "block_number") == [
        (1, 11),
        (9, 1),
    ]
    assert_dataframes_equal(
        tables.read(sealing.SEALED).union(tables.read(sealing.HOT)), events_df
    )
    assert rows(tables.read(sealing.SEALED_THROUGH)) == [(1, 10)]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns
        for file in Path(tables.folders(sealing.SEALED)[0]).iterdir()
    }


def test_malformed_json_lines_are_quarantined_with_raw_text(spark, tmp_path):
    log = {
        "chainId": "0x1",
        "blockNumber": "0xA",
        "logIndex": "0x0",
        "blockHash": "0xb",
        "transactionHash": "0xc",
    }
    log |= {
        "address": ROUTER.upper(),
        "topics": ["0xAB", None],
        "data": "0xCD",
        "removed": False,
    }
    valid_overrides = [
        {},
        {},
        {"logIndex": "0x1", "topics": None},
        {"blockNumber": "0x9"},
        {"address": X},
    ]
    valid_lines = [json.dumps(log | overrides) for overrides in valid_overrides]
    corruptions = [
        {"blockNumber": "10"},
        {"logIndex": "0x" + "f" * 16},
        {"chainId": "0x" + "f" * 17},
        {"address": None},
    ]
    malformed_lines = [valid_lines[0][:-1], "", "[]", "text"]
    malformed_lines += [
        json.dumps(log | overrides) for overrides in [*corruptions, {"topics": 5}]
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "logs.jsonl").write_text(
        "\n".join(valid_lines + malformed_lines)
    )

    tables = intake.ingest_json_logs(
        spark, str(tmp_path / "landing"), MANIFEST.bindings, str(tmp_path / "out")
    )
    assert rows(
        tables.read(intake.LOGS), "log_index", "address", "topics", "data_hex", "copies"
    ) == [
        (0, ROUTER, ("0xab", None), "0xcd", 2),
        (1, ROUTER, None, "0xcd", 1),
    ]
    assert rows(tables.read(intake.UNREADABLE)) == sorted(
        (line,) for line in malformed_lines
    )
