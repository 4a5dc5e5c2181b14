"""Tests for publishing views and upserting increments into stored views."""

from eventledger.plans import publish, upserts
from eventledger.sources.table_set import TableSet
from eventledger.views.catalog import ENTITY_VIEWS
from tests.builders import MANIFEST, Events, Logs, address
from tests.support import assert_dataframes_equal, rows, stopped_before_publishing

X, Y = address(0xB1), address(0xB2)


def test_publish_replaces_all_views_atomically(spark, tmp_path):
    def build_ledger(finalized: int):
        events = (
            Events()
            .head(finalized=finalized)
            .create((1, 0), X)
            .create((1, 0), X, chain_id=9)
            .intent((2, 0), "a")
        )
        events.intent((2, 1), "b").fill((5, 0), X, "a").receiver(
            (6, 0), "LpReimbursed", "a", vault=X
        )
        return events.ledger(spark)

    publish.publish_entity_views(build_ledger(4), str(tmp_path))
    with stopped_before_publishing():
        publish.publish_entity_views(build_ledger(6), str(tmp_path))
    old_tables = TableSet(spark, str(tmp_path))
    assert rows(old_tables.read(publish.AS_OF)) == [(1, 4)]
    assert (
        old_tables.read("pending_intents").count(),
        old_tables.read("fills").count(),
    ) == (2, 0)

    publish.publish_entity_views(build_ledger(6), str(tmp_path))
    new_tables = TableSet(spark, str(tmp_path))
    finalized_ledger = build_ledger(6).as_of("finalized")
    assert rows(new_tables.read(publish.AS_OF)) == [(1, 6)]
    for name, view in ENTITY_VIEWS.items():
        assert_dataframes_equal(new_tables.read(name), view(finalized_ledger))


def test_duplicate_creation_logs_produce_one_vault(spark, tmp_path):
    chain = Logs()
    chain.create((20, 0), X, "first")
    chain.create((21, 0), X, "second")
    chain.deposit((22, 0), X, 5)
    chain.deposit((99, 0), X, 7)
    heads = Events().head(finalized=50).ledger(spark).chain_heads
    views = publish.run_project(*chain.frames(spark), heads, MANIFEST, str(tmp_path))
    assert rows(views.read("vaults"), "label", "liquid_balance") == [("first", 5)]
    assert views.read("fee_snapshots").count() == 1


def test_upsert_intents_retains_unmatched_fills_and_uses_earliest_fill(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))

    def upsert_and_read(increment_id: str, events: Events) -> list[tuple]:
        upserts.upsert_intents(tables, increment_id, events.ledger(spark))
        return rows(tables.read(upserts.CROSS_CHAIN_INTENTS), "id", "fill_vault")

    assert upsert_and_read("one", Events().fill((9, 0), X, "a", chain_id=2)) == []
    intent_events = (
        Events().intent((1, 0), "a", destination_chain_id=2).intent((1, 1), "b")
    )
    assert upsert_and_read("two", intent_events) == [("a", X), ("b", None)]
    assert upsert_and_read("three", Events().fill((8, 0), Y, "a", chain_id=2)) == [
        ("a", Y),
        ("b", None),
    ]


def test_upsert_vault_flows_is_idempotent_across_retries(spark, tmp_path):
    first = (
        Events()
        .vault((9, 0), X, "Deposit", assets="5")
        .vault((8, 0), X, "PausedSet", paused="true")
        .ledger(spark)
    )
    second = Events().create((1, 0), X).vault((3, 0), X, "Deposit", assets="2")
    second.vault((4, 0), X, "PausedSet", paused="false")
    upserts.upsert_vault_flows(TableSet(spark, str(tmp_path)), "one", first)
    with stopped_before_publishing():
        upserts.upsert_vault_flows(
            TableSet(spark, str(tmp_path)), "two", second.ledger(spark)
        )

    tables = TableSet(spark, str(tmp_path))
    retries = [
        ("two", second.ledger(spark)),
        ("two", second.ledger(spark)),
        ("one", first),
    ]
    assert [upserts.upsert_vault_flows(tables, *args) for args in retries] == [
        True,
        False,
        False,
    ]
    assert rows(tables.read(upserts.INCREMENTS), "increment_id") == [("one",), ("two",)]
    assert rows(
        tables.read(upserts.VAULT_FLOWS), "liquid_balance", "paused", "updated_at_block"
    ) == [(7, True, 9)]
