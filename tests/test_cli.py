"""End-to-end CLI tests, from raw log ingestion to query results."""

import pytest

from eventledger.cli import main
from eventledger.sources.table_set import TableSet
from tests.builders import MANIFEST, Events, Logs, address, manifest_tables, write_table
from tests.support import rows

VAULT_X = address(0xB1)


def test_listing_queries_needs_no_data(capsys):
    assert main(["list"]) == 0
    assert "vault_listing" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])


def test_indexes_and_queries_raw_logs_end_to_end(spark, tmp_path, capsys):
    chain = Logs()
    chain.create((20, 0), VAULT_X)
    chain.deposit((21, 0), VAULT_X, 500)
    chain.deposit((22, 0), VAULT_X, 55)
    inputs = {
        "raw_logs": chain.logs[:2],
        "block_headers": chain.headers,
        **Events().head().tables,
    }
    for name, records in (inputs | manifest_tables(MANIFEST)).items():
        write_table(name, records, tmp_path / f"{name}.parquet")
    write_table(
        "raw_logs", chain.logs[1:], tmp_path / "landing" / "raw_logs" / "new.parquet"
    )
    data_args = ["--data", str(tmp_path)]
    index_dir = str(tmp_path / "index")

    assert main(["catch-up", *data_args, "--index", index_dir]) == 0
    assert (
        main(
            [
                "follow",
                *data_args,
                "--index",
                index_dir,
                "--landing",
                str(tmp_path / "landing"),
            ]
        )
        == 0
    )
    assert main(["tables", "--index", index_dir]) == 0
    assert "assets_dec" in capsys.readouterr().out
    assert main(["check", *data_args, "--from-index", index_dir]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT liquid_balance FROM vaults",
                *data_args,
                "--from-index",
                index_dir,
            ]
        )
        == 0
    )
    assert "|555 " in capsys.readouterr().out
    for command, expected_output in (
        (["status"], "|999978 "),
        (["recent", "liquidity_vault__deposit", "--count", "1"], "000000000022-000000"),
        (["event", "1", "000000000021-000000"], "assets -> 500"),
        (["balances", "1", VAULT_X], "|balance|"),
    ):
        assert main([*command, *data_args, "--index", index_dir]) == 0
        assert expected_output in capsys.readouterr().out

    (tmp_path / "checks").mkdir()
    (tmp_path / "checks" / "rich.sql").write_text(
        "SELECT * FROM vaults WHERE liquid_balance > 500"
    )
    assert (
        main(
            [
                "check",
                *data_args,
                "--from-index",
                index_dir,
                "--checks",
                str(tmp_path / "checks"),
            ]
        )
        == 1
    )


def test_failed_check_returns_nonzero_exit_code(spark, messy_dir, capsys):
    assert main(["check", "--data", messy_dir]) == 1
    assert "double_fill" in capsys.readouterr().out


def test_live_table_matches_saved_query_result(spark, tmp_path):
    transfers = (
        Events().transfer((1, 0), address(0), VAULT_X, 7).tables["token_transfers"]
    )
    for file in ("token_transfers.parquet", "landing/token_transfers/new.parquet"):
        write_table("token_transfers", transfers, tmp_path / file)
    data_args = ["--data", str(tmp_path)]
    live_dir = str(tmp_path / "live")
    saved_dir = str(tmp_path / "saved")
    main(
        [
            "track",
            "token_balances",
            *data_args,
            "--landing",
            str(tmp_path / "landing"),
            "--out",
            live_dir,
        ]
    )
    main(["query", "token_balances", *data_args, "--save", saved_dir])
    assert (
        rows(TableSet(spark, live_dir).read("token_balances"))
        == rows(spark.read.parquet(saved_dir))
        != []
    )
