"""Index contract logs, publish the protocol's views, and query them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventledger.analytics import queries as analytics_queries
from eventledger.index import finality, ingest, intake
from eventledger.index import queries as index_queries
from eventledger.index.repair import repair_index
from eventledger.index.store import EventIndex, compact_index
from eventledger.inspection import relations, values
from eventledger.models import queries as model_queries
from eventledger.plans import queries as plan_queries
from eventledger.plans.publish import publish_entity_views, count_published_rows
from eventledger.quality import queries as quality_queries
from eventledger.quality import user_checks
from eventledger.quality.invariants import invariant_checks
from eventledger.quality.parity import parity_diff
from eventledger.serving import catalog, sql_access
from eventledger.serving import queries as serving_queries
from eventledger.serving.export import export_exact_json
from eventledger.serving.index_reader import IndexReader
from eventledger.session import build_session
from eventledger.sources.files import new_work_path
from eventledger.sources.ledger import Ledger, read_table
from eventledger.sources.manifest import Manifest, read_bindings
from eventledger.sources.manifest_files import read_manifest
from eventledger.streaming import agent, follow, live_views, monitors, snapshots
from eventledger.streaming import queries as streaming_queries
from eventledger.streaming.feeds import read_streams
from eventledger.streaming.live_views import (
    INTENT_STREAMS,
    PROTOCOL_STREAMS,
    VAULT_STREAMS,
)
from eventledger.views import queries as view_queries
from eventledger.views.catalog import ENTITY_VIEWS

Arguments = argparse.Namespace

_QUERY_MODULES = (
    view_queries,
    index_queries,
    plan_queries,
    streaming_queries,
    serving_queries,
    quality_queries,
    analytics_queries,
    model_queries,
    relations,
    values,
)

# Maps each streaming job's name to its function and the tables it reads as streams.
_LIVE_JOBS = {
    "vaults": (live_views.track_vaults, VAULT_STREAMS),
    "intents": (live_views.track_intents, INTENT_STREAMS),
    "protocol_state": (live_views.track_protocol_state, PROTOCOL_STREAMS),
    "token_balances": (live_views.track_token_balances, ("token_transfers",)),
    "fee_snapshots": (snapshots.track_fee_snapshots, ("vault_events",)),
    "fill_matches": (monitors.match_fills, ("intent_created", "vault_events")),
    "fill_windows": (monitors.track_fill_windows, ("vault_events",)),
    "expiry_alerts": (monitors.track_expiry_alerts, INTENT_STREAMS),
    "work_list": (agent.poll, PROTOCOL_STREAMS),
}

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with the input tables, each as <table>.parquet",
    },
    "--index": {"required": True, "help": "folder of the index"},
    "--from-index": {
        "metavar": "FOLDER",
        "help": "take the events from this index instead of the input tables",
    },
    "--chain": {"type": int, "help": "use only the chain with this id"},
    "--manifest": {
        "nargs": "+",
        "metavar": "TOML",
        "help": "one file per chain, instead of the configuration tables",
    },
    "--landing": {"required": True, "help": "folder in which new files arrive"},
    "--out": {"required": True, "help": "folder for the output"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write all rows there as Parquet instead of showing the first",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '10 seconds'; by default the job stops once caught up",
    },
    "--max-files": {"type": int, "help": "the most files per table in one batch"},
    "--finality-only": {
        "action": "store_true",
        "help": "index a log only once its block is final",
    },
    "--window": {
        "type": int,
        "default": ingest.WINDOW_BLOCKS,
        "help": "blocks per window",
    },
    "--max-windows": {"type": int, "help": "windows per chain between two cursors"},
    "--depth": {
        "type": int,
        "help": "look only this many blocks below each chain's finalized block",
    },
    "--views": {
        "metavar": "FOLDER",
        "help": "folder with your own views as .sql files",
    },
    "--checks": {
        "metavar": "FOLDER",
        "help": "run your own checks, the .sql files there, instead of the invariants",
    },
    "--report": {
        "metavar": "FOLDER",
        "help": "keep the rows that violate your checks there",
    },
    "--descriptions": {
        "metavar": "TOML",
        "help": "file with your own descriptions of tables, views and columns",
    },
    "--count": {"type": int, "default": 10, "help": "rows per chain"},
    "--expected": {
        "required": True,
        "help": "Parquet table with the same entity from another source",
    },
    "--key": {
        "nargs": "+",
        "required": True,
        "help": "the columns that identify a row",
    },
    "view": {"choices": list(ENTITY_VIEWS)},
    "job": {"choices": list(_LIVE_JOBS)},
    "statement": {"help": "a query in Spark SQL"},
    "table": {"help": "an event table, such as liquidity_vault__fast_filled"},
    "chain_id": {"type": int},
    "entity_id": {"help": "block number and log index, such as 000000001234-000005"},
    "holder": {"help": "an address"},
    "name": {"help": "a name that the list command shows"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    parser = _build_parser()
    given = parser.parse_args(argv)
    if given.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in get_named_queries().items()
        }
        print(
            "".join(f"{name:28}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return 0
    if given.command == "query" and given.name not in get_named_queries():
        parser.error(f"there is no query {given.name}; see the list command")
    return given.run(build_session(), given) or 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions that run on a directory of input tables, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    ingest_options = ("--data", "--index", "--manifest")
    ledger_options = ("--data", "--from-index", "--chain")
    lookup_options = ("--data", "--index", "--save")
    sql_options = (*ledger_options, "--manifest", "--views", "--descriptions")
    for name, handler, options in (
        ("intake", _intake, ("--data", "--manifest", "--landing", "--out")),
        ("backfill", _backfill, ingest_options),
        ("catch-up", _catch_up, (*ingest_options, "--window", "--max-windows")),
        (
            "follow",
            _follow,
            (*ingest_options, "--landing", "--finality-only", "--every", "--max-files"),
        ),
        ("live", _live, (*ingest_options, "--landing", "--every", "--max-files")),
        ("add-contracts", _add_contracts, (*ingest_options, "--save")),
        ("repair", _repair, ("--data", "--index", "--depth", "--save")),
        ("compact", _compact, ("--index",)),
        ("tables", _tables, ("--index",)),
        ("status", _status, lookup_options),
        ("recent", _recent, ("table", *lookup_options, "--count")),
        ("event", _event, ("chain_id", "entity_id", *lookup_options)),
        ("balances", _balances, ("chain_id", "holder", *lookup_options)),
        ("catalog", _catalog, (*sql_options, "--out", "--save")),
        ("publish", _publish, (*ledger_options, "--out", "--save")),
        ("export", _export, ("view", *ledger_options, "--out")),
        ("sql", _sql, ("statement", *sql_options, "--save")),
        ("check", _check, (*sql_options, "--checks", "--report")),
        ("diff", _diff, ("view", *ledger_options, "--expected", "--key", "--save")),
        (
            "track",
            _track,
            ("job", "--data", "--landing", "--out", "--every", "--max-files"),
        ),
        ("query", _query, ("name", "--data", "--save")),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _intake(spark: SparkSession, given: Arguments) -> None:
    """Ingest the fixed contracts' logs from a node's JSON lines into a table."""
    if given.manifest:
        bindings = read_manifest(given.manifest).bindings
    else:
        bindings = read_bindings(read_table(spark, given.data, "contract_bindings"))
    intake.ingest_json_logs(spark, given.landing, bindings, given.out)


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Build the whole index from raw_logs and block_headers."""
    ingest.backfill(
        *_read_raw_inputs(spark, given), _load_manifest(spark, given), given.index
    )


def _catch_up(spark: SparkSession, given: Arguments) -> None:
    """Index the landed logs in block windows, resuming from the stored cursors."""
    (logs, headers), manifest = _read_raw_inputs(spark, given), _load_manifest(
        spark, given
    )
    last_landed_blocks = {
        chain_id: last for chain_id, (_, last) in ingest.block_spans(logs).items()
    }
    while ingest.catch_up(
        logs,
        headers,
        manifest,
        given.index,
        last_landed_blocks,
        given.max_windows,
        given.window,
    ):
        print("cursors:", ingest.cursors(EventIndex.open(spark, given.index).version))


def _follow(spark: SparkSession, given: Arguments) -> None:
    """Stream logs from <landing>/raw_logs into the index."""
    logs = read_streams(spark, given.landing, ["raw_logs"], given.max_files)["raw_logs"]
    read_headers, read_heads = (
        partial(read_table, spark, given.data, name)
        for name in ("block_headers", "chain_heads")
    )
    if given.finality_only:
        _run_streaming_job(
            follow.follow_final_logs(
                logs,
                read_headers,
                read_heads,
                _load_manifest(spark, given),
                given.index,
            ),
            given,
        )
        finality.release(read_headers(), read_heads(), given.index)
    else:
        _run_streaming_job(
            follow.follow_logs(
                logs, read_headers, _load_manifest(spark, given), given.index
            ),
            given,
        )


def _live(spark: SparkSession, given: Arguments) -> None:
    """Keep the index and all ten views current from <landing>/raw_logs and <landing>/block_headers."""
    logs, headers = read_streams(
        spark, given.landing, ["raw_logs", "block_headers"], given.max_files
    ).values()
    read_heads = partial(read_table, spark, given.data, "chain_heads")
    _run_streaming_job(
        follow.follow_project(
            logs, headers, read_heads, _load_manifest(spark, given), given.index
        ),
        given,
    )


def _add_contracts(spark: SparkSession, given: Arguments) -> None:
    """Backfill manifest bindings that are missing from the index."""
    previous_index = EventIndex.open(spark, given.index)
    ingest.add_contracts(
        *_read_raw_inputs(spark, given), _load_manifest(spark, given), given.index
    )
    _write_or_show(
        EventIndex.open(spark, given.index)
        .growth_since(previous_index)
        .filter("rows_after > rows_before"),
        given,
    )


def _repair(spark: SparkSession, given: Arguments) -> None:
    """Reconcile the index with the canonical headers, and report the events removed and added."""
    heads = (
        []
        if given.depth is None
        else read_table(spark, given.data, "chain_heads").collect()
    )
    start_blocks = {head.chain_id: head.finalized - given.depth for head in heads}
    _write_or_show(
        repair_index(*_read_raw_inputs(spark, given), given.index, start_blocks), given
    )


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Compact event tables that are fragmented across many batches."""
    compact_index(spark, given.index)


def _tables(spark: SparkSession, given: Arguments) -> None:
    """Describe the tables of an index and their columns."""
    version = EventIndex.open(spark, given.index).version
    for name in version.names():
        print(f"{name}: {version.description(name)}")
        for field in version.schema(name):
            print(
                f"    {field.name:24}{field.dataType.simpleString():16}{field.metadata.get('comment', '')}"
            )


def _status(spark: SparkSession, given: Arguments) -> None:
    """Show each chain's indexing progress and its lag behind the tip."""
    _write_or_show(
        _open_index_reader(spark, given, given.index).status().orderBy("chain_id"),
        given,
    )


def _recent(spark: SparkSession, given: Arguments) -> None:
    """Show the latest rows of an index table."""
    _write_or_show(
        _open_index_reader(spark, given, given.index)
        .recent(given.table, given.count)
        .orderBy("chain_id", "recency"),
        given,
    )


def _event(spark: SparkSession, given: Arguments) -> None:
    """Look up a single event in an index."""
    _write_or_show(
        _open_index_reader(spark, given, given.index).events(
            [(given.chain_id, given.entity_id)]
        ),
        given,
    )


def _balances(spark: SparkSession, given: Arguments) -> None:
    """Look up an address's token balances in an index."""
    _write_or_show(
        _open_index_reader(spark, given, given.index).balances(
            given.chain_id, given.holder
        ),
        given,
    )


def _catalog(spark: SparkSession, given: Arguments) -> None:
    """Publish the catalog of all tables and views, with their sizes, caveats and descriptions."""
    manifest, views = _register_sql_views(spark, given)
    descriptions = catalog.read_descriptions(spark, given.descriptions)
    _write_or_show(
        catalog.publish_catalog(spark, manifest, views, descriptions, given.out), given
    )


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Publish the ten entity views as of each chain's finalized block."""
    _write_or_show(
        count_published_rows(
            publish_entity_views(_load_ledger(spark, given), given.out)
        ).orderBy("chain_id", "view_name"),
        given,
    )


def _export(spark: SparkSession, given: Arguments) -> None:
    """Export an entity view as JSON lines with exact amounts, as of each chain's tip."""
    ledger = _load_ledger(spark, given).as_of("tip")
    export_exact_json(
        ENTITY_VIEWS[given.view](ledger), sql_access.provenance(ledger), given.out
    )


def _sql(spark: SparkSession, given: Arguments) -> None:
    """Run a read-only SQL query on the event tables and views, and show its block provenance."""
    _register_sql_views(spark, given)
    _write_or_show(sql_access.run_read_only_query(spark, given.statement), given)
    spark.table("provenance").show(truncate=False)


def _check(spark: SparkSession, given: Arguments) -> int:
    """Check the invariants, or run your own SQL checks. The exit status is 1 unless all pass."""
    if given.checks:
        _register_sql_views(spark, given)
        results = user_checks.run_checks(
            spark, given.checks, given.report or new_work_path(spark, "checks")
        )
        results.orderBy("check_name").show(results.count(), truncate=100)
        return 0 if user_checks.all_passed(results) else 1
    failed_checks = (
        invariant_checks(_load_ledger(spark, given)).filter("NOT passed").collect()
    )
    for chain_id, rule, violations, _ in sorted(failed_checks):
        print(f"chain {chain_id}: {rule}: {violations}")
    return 1 if failed_checks else 0


def _diff(spark: SparkSession, given: Arguments) -> None:
    """Compare an entity view with the same entity from another indexer."""
    actual = ENTITY_VIEWS[given.view](_load_ledger(spark, given))
    _write_or_show(
        parity_diff(actual, spark.read.parquet(given.expected), given.key), given
    )


def _track(spark: SparkSession, given: Arguments) -> None:
    """Keep a live table current from the decoded events that land under <landing>/<table>."""
    job, table_names = _LIVE_JOBS[given.job]
    streams = read_streams(spark, given.landing, table_names, given.max_files)
    _run_streaming_job(
        job(Ledger.read(spark, given.data).with_tables(**streams), given.out), given
    )
    if job is monitors.track_expiry_alerts:
        monitors.raise_due_alerts(
            read_table(spark, given.data, "chain_heads"), given.out
        )


def _query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query."""
    _write_or_show(get_named_queries()[given.name](spark, given.data), given)


def _read_raw_inputs(
    spark: SparkSession, given: Arguments
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, given.data, "raw_logs"), read_table(
        spark, given.data, "block_headers"
    )


def _load_manifest(spark: SparkSession, given: Arguments) -> Manifest:
    return (
        read_manifest(given.manifest)
        if given.manifest
        else Manifest.of(Ledger.read(spark, given.data))
    )


def _load_ledger(spark: SparkSession, given: Arguments) -> Ledger:
    ledger = Ledger.read(spark, given.data)
    if given.from_index:
        ledger = EventIndex.open(spark, given.from_index).ledger(
            chain_heads=ledger.chain_heads
        )
    return ledger if given.chain is None else ledger.on_chain(given.chain)


def _open_index_reader(
    spark: SparkSession, given: Arguments, index_path: str
) -> IndexReader:
    return IndexReader(
        EventIndex.open(spark, index_path), read_table(spark, given.data, "chain_heads")
    )


def _register_sql_views(
    spark: SparkSession, given: Arguments
) -> tuple[Manifest, list[str]]:
    """Register the tables, views and their descriptions with Spark SQL, and return the manifest and view names."""
    if given.from_index:
        reader = _open_index_reader(spark, given, given.from_index)
        manifest = reader.index.manifest
        relations_by_name = reader.relations(given.chain)
    else:
        manifest = _load_manifest(spark, given)
        relations_by_name = sql_access.relations(
            _load_ledger(spark, given).as_of("tip"), manifest
        )
    views = [*ENTITY_VIEWS, *sql_access.register(spark, relations_by_name, given.views)]
    catalog.register_descriptions(
        spark, manifest, views, catalog.read_descriptions(spark, given.descriptions)
    )
    return manifest, views


def _run_streaming_job(writer: DataStreamWriter, given: Arguments) -> None:
    trigger = {"processingTime": given.every} if given.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _write_or_show(df: DataFrame, given: Arguments) -> None:
    if given.save:
        df.write.parquet(given.save)
    else:
        df.show(100, truncate=False)
