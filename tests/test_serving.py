"""Tests for lookups, listings, SQL access and exports."""

import json
from pathlib import Path

import pytest

from eventledger.crosscheck import build_crosscheck_sql
from eventledger.index.sealing import index_status
from eventledger.serving import catalog, export, listings, lookups, queries, sql_access
from eventledger.views.catalog import ENTITY_VIEWS
from eventledger.views.fills import fills
from tests.builders import MANIFEST, TOKEN, Events, address
from tests.support import assert_matches_sql, rows

X, Y = address(0xB1), address(0xB2)


@pytest.fixture(scope="module")
def ledger(spark):
    events = (
        Events().head(tip=8, finalized=4).head(2).create((5000, 0), X).create((1, 0), Y)
    )
    events.fill((2, 0), X, "a", 10**38 - 2).fill((3, 0), X, None, 10**38).fill(
        (9, 0), Y, "beyond the tip"
    )
    events.control(
        (4, 0),
        "LimitsConfigured",
        {"maxIntentAmount": "5", "maxInFlightValue": str(2**256 - 1)},
    )
    events.transfer((5, 0), X, Y, 6)
    for request_id, block in enumerate((2, 4)):
        events.request(request_id, "entity", f" {block:012d}-000000")
    return events.ledger(spark)


def test_entity_lookup_matches_reference_sql(spark, messy_dir, data_root):
    for data_dir in (messy_dir, str(data_root / "sf0.01")):
        result_df = queries.entity_by_id(spark, data_dir)
        assert_matches_sql(
            result_df.drop("params_json"),
            build_crosscheck_sql("entity_locations"),
            data_dir,
        )
        assert result_df.filter("(status = 'found') = (params_json IS NULL)").isEmpty()


def test_entity_lookup_returns_event_specific_params(ledger):
    fill, limits = (
        json.loads(text)
        for _, text in rows(lookups.entity_by_id(ledger), "request_id", "params_json")
    )
    assert set(fill) == {
        "intent_id",
        "recipient",
        "signer",
        "input_amount",
        "output_amount",
        "fee_amount",
        "fee_bps",
    }
    assert limits == {"maxIntentAmount": "5", "maxInFlightValue": str(2**256 - 1)}


def test_vault_listing_is_sorted_by_rank(ledger):
    assert [
        (row.list_rank, row.id) for row in listings.vault_listing(ledger).collect()
    ] == [(1, Y), (2, X)]


def test_event_tables_and_views_are_queryable_by_name(spark, ledger):
    sql_access.register_views(ledger, MANIFEST)
    for name, table in MANIFEST.tables.items():
        assert spark.table(name).schema.simpleString() == table.schema.simpleString()
    assert all(spark.catalog.tableExists(name) for name in ENTITY_VIEWS)
    limits_df = spark.sql(
        "SELECT maxIntentAmount_dec, maxInFlightValue_dec FROM intent_router__limits_configured"
    )
    assert rows(limits_df) == [(5, None)]
    assert rows(spark.sql("SELECT `from`, value_dec FROM token__transfer")) == [(X, 6)]
    comments = {
        row.col_name: row.comment
        for row in spark.sql("DESCRIBE liquidity_vault__deposit").collect()
    }
    assert "assets_dec" in comments["assets"]


def test_query_excludes_blocks_after_tip_and_supports_user_views(ledger, tmp_path):
    (tmp_path / "10-first.sql").write_text(
        "-- Blocks with fills.\ncreate view busy as SELECT block_number FROM fills;\n"
    )
    (tmp_path / "20-after_busy.sql").write_text(
        "SELECT block_number + 1 AS block FROM busy -- the next one"
    )
    (tmp_path / "notes.txt").write_text("Not a view.")
    statement = "WITH late AS (SELECT * FROM after_busy WHERE block > :floor) SELECT * FROM late ORDER BY block DESC;"
    result = sql_access.run_query_at_tip(
        ledger, MANIFEST, statement, {"floor": 0}, str(tmp_path)
    )
    assert [row.block for row in result.rows.collect()] == [4, 3]
    assert rows(result.provenance)[0] == (1, 8, 4)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW kept",
        "CREATE OR REPLACE TEMP VIEW kept AS SELECT 2",
        "INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM one",
        "FROM kept INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT *",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet (SELECT 1",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet WITH one AS (SELECT 1",
        "SELECT 1; DROP VIEW kept",
        "/* SELECT */ SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'DROP VIEW kept'",
        "BEGIN DROP VIEW kept; END",
        "CACHE TABLE kept",
        "CLEAR CACHE",
        "RESET",
        "EXPLAIN DROP VIEW kept",
        "DESCRIBE kept; DROP VIEW kept",
        "/* /* */ SHOW */ DROP VIEW kept",
        "",
    ],
)
def test_rejects_non_query_statements(spark, tmp_path, statement):
    spark.range(1).createOrReplaceTempView("kept")
    with pytest.raises(sql_access.RejectedStatementError):
        sql_access.run_read_only_query(
            spark, statement.format(target=tmp_path / "written")
        )
    assert rows(spark.table("kept")) == [(0,)]
    assert not (tmp_path / "written").exists()


def test_query_supports_quoted_identifiers_and_chain_filter(ledger):
    statement = 'SELECT "intentId", "outputAmount_dec" FROM "liquidity_vault__fast_filled" ORDER BY _seq LIMIT 1'
    assert rows(
        sql_access.run_query_at_tip(ledger.on_chain(1), MANIFEST, statement).rows
    ) == [("a", 10**38 - 2)]
    result = sql_access.run_query_at_tip(
        ledger.on_chain(2),
        MANIFEST,
        "SELECT chain_id, intents_filled FROM protocol_state",
    )
    assert rows(result.rows) == [(2, 0)]


def test_read_only_query_allows_sql_keywords_in_string_literals(spark):
    assert rows(
        sql_access.run_read_only_query(spark, "SELECT 'DROP TABLE x; -- no'")
    ) == [("DROP TABLE x; -- no",)]


def test_export_preserves_precision_and_includes_provenance(ledger, tmp_path):
    def read_json_records(name: str) -> list[dict]:
        part_files = Path(tmp_path, name).glob("*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    export.export_exact_json(
        fills(ledger), sql_access.provenance(ledger), str(tmp_path)
    )
    assert {row["output_amount"] for row in read_json_records(export.ROWS)} == {
        str(10**38 - 2),
        None,
        "99",
    }
    assert all(
        list(row) == fills(ledger).columns for row in read_json_records(export.ROWS)
    )
    assert sorted(
        tuple(row.values()) for row in read_json_records(export.PROVENANCE)
    ) == [(1, 3, 8, 4), (2, 0, 10**6, 10**6)]


def test_stamped_result_preserves_order_and_includes_provenance(spark, ledger):
    result = sql_access.run_query_at_tip(
        ledger,
        MANIFEST,
        "SELECT chain_id, block_number FROM fills ORDER BY block_number DESC",
    )
    assert [row.block_number for row in result.stamped().collect()] == [3, 2]
    for statement in (
        "SELECT count(*) FROM fills",
        "TABLE provenance",
        "DESCRIBE fills",
        "SHOW TABLES;",
        "EXPLAIN TABLE fills",
    ):
        stamped_df = result._replace(
            rows=sql_access.run_read_only_query(spark, statement)
        ).stamped()
        assert len(set(stamped_df.columns)) == len(stamped_df.columns)
        assert json.loads(stamped_df.first()["_provenance"])[0] == {
            "chain_id": 1,
            "as_of": 8,
            "sealed_through": 4,
        }


def test_sql_views_do_not_require_token_table(spark, messy_dir, tmp_path):
    for table_path in Path(messy_dir).glob("*.parquet"):
        if table_path.stem not in (
            "token_transfers",
            "raw_logs",
            "block_headers",
            "lookups",
        ):
            (tmp_path / table_path.name).symlink_to(table_path)
    assert_matches_sql(
        queries.sql_views(spark, str(tmp_path)),
        build_crosscheck_sql("busy_owners"),
        messy_dir,
    )


def test_user_descriptions_are_published_and_visible_in_sql(spark, ledger, tmp_path):
    (tmp_path / "big.sql").write_text("SELECT id FROM fills WHERE output_amount > 100")
    (tmp_path / "texts.toml").write_text(
        'big.description = "Large fills"\nliquidity_vault__deposit.columns.assets = "Paid in"'
    )
    views = ["vaults", *sql_access.register_views(ledger, MANIFEST, str(tmp_path))]
    descriptions = catalog.read_descriptions(spark, f"{tmp_path}/texts.toml")
    catalog_df = catalog.publish_catalog(
        spark, MANIFEST, views, descriptions, f"{tmp_path}/out"
    )
    assert rows(
        catalog_df.filter("description = user_description"),
        "kind",
        "column_name",
        "row_count",
        "caveat",
    ) == [
        ("table", "assets", 0, "big_int"),
        ("view", "", 1, None),
    ]
    assert catalog_df.filter(
        "relation_name = 'vaults' AND description <> ''"
    ).count() == 1 + len(spark.table("vaults").columns)
    catalog.register_descriptions(spark, MANIFEST, views, descriptions)
    assert ("assets", "string", "Paid in") in rows(
        sql_access.run_read_only_query(spark, "DESC liquidity_vault__deposit")
    )
    assert ("Large fills",) in rows(spark.table("catalog"), "description")


def test_lookup_requests_are_normalized_scoped_by_chain_and_deduplicated(spark):
    events = (
        Events()
        .create((1, 0), X)
        .fill((3, 0), X, X, 5, fee_bps=2)
        .fill((2, 9), Y, X, fee_bps=1)
    )
    events.transfer((4, 0), X, Y, 3).transfer((5, 0), address(0), X, 10**38)
    for route in ("vault", "fill", "balance"):
        events.request(1, route, f" {X.upper()} ").request(
            1, route, f" {X.upper()} "
        ).request(2, route, X, chain_id=2)
        events.request(3, route, X, chain_id=None).request(4, route, None)
    ledger = (
        events.request(5, "vault", Y).request(5, "balance", address(0)).ledger(spark)
    )
    not_found = [(request_id, False, None) for request_id in (2, 3, 4, 5)]
    assert rows(
        lookups.vault_state(ledger), "request_id", "found", "liquid_balance"
    ) == [(1, True, -5), *not_found]
    assert rows(lookups.fill_for_intent(ledger), "request_id", "found", "fee_bps") == [
        (1, True, 1),
        *not_found[:3],
    ]
    assert rows(lookups.balance_lookup(ledger)) == [(1, TOKEN, X, -3)]


def test_listings_break_ties_and_apply_limit(spark):
    events = (
        Events()
        .intent((1, 1), "a")
        .intent((1, 0), "b")
        .intent((0, 0), "filled")
        .intent((2, 0), "c")
    )
    events.fill((3, 0), X, "filled").fill((3, 0), X, "a", chain_id=2)
    events.receiver((4, 0), "SettledWithProof", "a").receiver(
        (4, 1), "HeldForVault", "b", second=True
    )
    for log_index, (holder, amount) in enumerate({Y: 4, X: 4, address(1): 2}.items()):
        events.transfer((5, log_index), address(2), holder, amount)
    ledger = events.ledger(spark)
    assert rows(
        listings.oldest_pending(ledger, 2), "queue_rank", "id", "canonical_status"
    ) == [(1, "a", "PENDING"), (2, "b", "SETTLED")]
    assert rows(listings.top_balances(ledger, 2), "holder_rank", "holder", "share") == [
        (1, X, 0.4),
        (2, Y, 0.4),
    ]
    assert rows(
        listings.recent_rows(ledger, 1).filter("block_timestamp > 30"),
        "table_name",
        "entity_id",
    ) == [
        ("settlement_receiver_2__held_for_vault", "000000000004-000001"),
        ("settlement_receiver__settled_with_proof", "000000000004-000000"),
        ("token__transfer", "000000000005-000002"),
    ]


def test_block_headers_advance_index_status_without_affecting_row_counts(spark):
    events = Events().head(tip=8, finalized=4).head(2).head(3, tip=50, finalized=40)
    events.fill((4, 0), X, "a").transfer((5, 0), X, Y)
    events.tables["block_headers"] = [
        {"chain_id": chain_id, "block_number": 9} for chain_id in (1, 3, 9)
    ]
    status_df = index_status(events.ledger(spark)).drop("chain_name", "tip")
    assert rows(status_df) == [
        (1, 9, 0, 4, 1, 1),
        (2, None, None, None, 0, 0),
        (3, 9, 41, 9, 0, 0),
    ]
