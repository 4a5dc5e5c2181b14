"""Classify raw logs and route them to event tables.

A log is *accepted* if it is in the canonical block at its height, is emitted by a bound contract or a factory's
child contract at or after its start block, is a listed event of that contract's ABI, and is well-formed.
"""

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions import words
from eventledger.operators.joins import filter_without_pushdown, lookup_join, union_all
from eventledger.sources.ledger import create_literal_df
from eventledger.sources.manifest import Binding, EventTable, Manifest
from eventledger.sources.schemas import SCHEMAS

HEIGHT_KEY = ("block_number", "chain_id")
LOG_KEY = ("block_hash", "log_index", "chain_id")
LOG_COLUMNS = (
    "chain_id",
    "block_number",
    "block_hash",
    "tx_hash",
    "log_index",
    "address",
    "topics",
    "data_hex",
)
CHILD_KEY = ("chain_id", "child")
CHILDREN_SCHEMA = (
    "chain_id bigint, child string, template string, created_at_block bigint"
)

ACCEPTED = "accepted"
# Stored events have no raw payload, so they are reclassified as logs with their decoded values in this column.
DECODED_COLUMN = "decoded_values"

_HEADER_STRUCT = "struct(fetched_at, block_hash AS canonical_hash, block_timestamp)"


def first_topic() -> Column:
    """Return a log's first topic in lowercase, or null if it has no topics."""
    return F.lower(F.get("topics", 0))


def has_topic_of(tables: Iterable[EventTable]) -> Column:
    """Check whether a log's first topic matches any of the tables. A cheap filter to apply before any shuffle."""
    return first_topic().isin(sorted({table.event.topic0 for table in tables}))


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate logs and count occurrences in ``copies``. Duplicates are combined map-side before the shuffle."""
    non_key_aggs = [
        F.expr(f"first(`{name}`) AS `{name}`")
        for name in logs.columns
        if name not in LOG_KEY
    ]
    return logs.groupBy(*LOG_KEY).agg(*non_key_aggs, F.count("*").alias("copies"))


def get_canonical_headers(headers: DataFrame) -> DataFrame:
    """Return the last fetched header's ``canonical_hash`` and timestamp per height; ties go to the greatest hash."""
    latest_headers = headers.groupBy(*HEIGHT_KEY).agg(
        F.expr(f"max({_HEADER_STRUCT}) AS header")
    )
    return latest_headers.select(
        *HEIGHT_KEY, "header.canonical_hash", "header.block_timestamp"
    )


def with_block_time(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Filter logs to canonical blocks and add ``block_timestamp``."""
    joined = lookup_join(logs, get_canonical_headers(headers), HEIGHT_KEY)
    return joined.filter("block_hash = canonical_hash").select(
        *logs.columns, "block_timestamp"
    )


def deduplicate_logs_with_headers(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate logs and add the ``canonical_hash`` and ``block_timestamp`` of their height in a single shuffle.

    Logs and headers are grouped by height. The number of logs per block is bounded, and duplicates are combined
    map-side. Logs with a null height key are salted so that they do not all end up in one group.
    """
    log_struct = F.struct(
        "block_hash", "log_index", *logs.drop(*HEIGHT_KEY, *LOG_KEY).columns
    ).alias("log")
    null_key_salt = F.expr(
        "if(block_number IS NULL OR chain_id IS NULL, xxhash64(block_hash, log_index), NULL) AS apart"
    )
    combined = union_all(
        [
            logs.select(*HEIGHT_KEY, null_key_salt, log_struct),
            headers.selectExpr(*HEIGHT_KEY, f"{_HEADER_STRUCT} AS header"),
        ]
    )
    blocks = combined.groupBy(*HEIGHT_KEY, "apart").agg(
        F.expr("sort_array(collect_set(log)) AS logs"), F.expr("max(header) AS header")
    )
    is_duplicate = "i > 0 AND log.block_hash <=> logs[i - 1].block_hash AND log.log_index <=> logs[i - 1].log_index"
    distinct_logs_sql = f"inline(filter(logs, (log, i) -> NOT ({is_duplicate})))"
    return blocks.selectExpr(
        *HEIGHT_KEY,
        "header.canonical_hash",
        "header.block_timestamp",
        distinct_logs_sql,
    )


def contract_logs(logs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the logs of bound contracts from their start blocks onward, with ``contract_alias``."""
    enriched_logs = with_binding(logs, manifest.bindings)
    return enriched_logs.filter("block_number >= start_block").select(
        *logs.columns, "contract_alias"
    )


def child_logs(logs: DataFrame, manifest: Manifest, children: DataFrame) -> DataFrame:
    """Return each child's logs of listed template events from its creation block onward, with ``contract_alias``."""
    enriched_logs = with_contract(
        logs.filter(has_topic_of(manifest.template_routes)), manifest, children
    )
    is_child = F.col("contract_alias").isin(manifest.templates) & F.expr(
        "block_number >= start_block"
    )
    return enriched_logs.filter(is_child).select(*logs.columns, "contract_alias")


def with_binding(logs: DataFrame, bindings: Iterable[Binding]) -> DataFrame:
    """Add the lowercase ``emitter`` and, if it is bound, its ``contract_alias``, ``abi_name`` and ``start_block``."""
    bindings_df = _build_broadcast_table(
        logs.sparkSession, map(asdict, bindings), SCHEMAS["contract_bindings"]
    )
    logs_with_emitter = logs.withColumn("emitter", F.lower("address"))
    return logs_with_emitter.join(
        bindings_df.withColumnRenamed("address", "emitter"),
        ["chain_id", "emitter"],
        "left",
    )


def with_contract(
    logs: DataFrame, manifest: Manifest, children: DataFrame
) -> DataFrame:
    """Add the same columns as ``with_binding``, also matching child contracts. Bindings take precedence.

    A child's entire creation block is included, since it emits logs before the factory's creation event. The
    registry grows with the chain, so it is broadcast only while Spark estimates it to be small enough.
    """
    registry = children.withColumnRenamed("child", "emitter")
    enriched_logs = lookup_join(
        with_binding(logs, manifest.bindings), registry, ["chain_id", "emitter"], "left"
    )
    return enriched_logs.withColumns(
        {
            "contract_alias": F.coalesce("contract_alias", "template"),
            "abi_name": F.coalesce("abi_name", "template"),
            "start_block": F.coalesce("start_block", "created_at_block"),
        }
    ).drop("template", "created_at_block")


def discover_children(
    logs: DataFrame, headers: DataFrame, manifest: Manifest
) -> DataFrame:
    """Extract child contracts from accepted factory logs, each with its template and earliest creation block."""
    rules = [
        {
            "chain_id": binding.chain_id,
            "emitter": binding.address,
            "topic0": event.topic0,
            "start_block": max(binding.start_block, factory.start_block),
            "template": factory.template,
            "child_place": [param.name for param in event.params].index(
                factory.child_param
            ),
            "layout": event.layout(),
        }
        for factory in manifest.factories
        for binding in manifest.bindings
        if binding.contract_alias == factory.contract_alias
        and factory.chain_id in (None, binding.chain_id)
        for event in manifest.events
        if event.listed
        and (event.abi_name, event.name) == (binding.abi_name, factory.event_name)
    ]
    schema = f"""chain_id bigint, emitter string, topic0 string, start_block bigint, template string,
        child_place int, layout {words.LAYOUT_SCHEMA}"""
    is_well_formed, param_values = _decode_payload(logs)
    creation_logs = (
        logs.withColumns({"emitter": F.lower("address"), "topic0": first_topic()})
        .join(
            _build_broadcast_table(logs.sparkSession, rules, schema),
            ["chain_id", "emitter", "topic0"],
        )
        .filter("block_number >= start_block")
        .withColumn("words", words.log_words())
        .withColumn("child", F.when(is_well_formed, F.get(param_values, "child_place")))
        .select(*HEIGHT_KEY, "block_hash", "template", "child")
    )
    creations = with_block_time(
        filter_without_pushdown(creation_logs, F.isnotnull("child")), headers
    )
    return get_earliest_creations(
        creations.withColumnRenamed("block_number", "created_at_block")
    )


def get_earliest_creations(creations: DataFrame) -> DataFrame:
    """Deduplicate creation records into a registry, keeping the earliest record for each child contract."""
    children = creations.groupBy(*CHILD_KEY).agg(
        F.min(F.struct("created_at_block", "template")).alias("first")
    )
    return children.select(*CHILD_KEY, "first.template", "first.created_at_block")


def classify_logs(
    logs: DataFrame, headers: DataFrame, manifest: Manifest, children: DataFrame
) -> DataFrame:
    """Deduplicate logs and add ``status``: accepted, or the first rejection reason. Input columns are unchanged.

    Also adds ``emitter``, ``contract_alias``, ``table_name`` and ``block_timestamp`` where known, and
    ``param_values`` for accepted logs. Invalid log content never fails the job.
    """
    layouts = [
        {
            "contract_alias": table.alias,
            "abi_name": table.event.abi_name,
            "topic0": table.event.topic0,
            "table_name": table.name,
            "layout": table.event.layout(),
        }
        for table in manifest.routes
    ]
    schema = f"contract_alias string, abi_name string, topic0 string, table_name string, layout {words.LAYOUT_SCHEMA}"
    is_well_formed, param_values = _decode_payload(logs)
    routed_logs = (
        with_contract(deduplicate_logs_with_headers(logs, headers), manifest, children)
        .withColumn("topic0", first_topic())
        .join(
            _build_broadcast_table(logs.sparkSession, layouts, schema),
            ["contract_alias", "abi_name", "topic0"],
            "left",
        )
        .withColumn("words", words.log_words())
    )
    is_canonical = F.col("block_hash") == F.col("canonical_hash")
    status = (
        F.when(is_canonical.isNull(), "no_header")
        .when(~is_canonical, "orphaned")
        .when(F.isnull("contract_alias"), "unknown_address")
        .when(F.col("block_number") < F.col("start_block"), "too_early")
        .when(F.isnull("table_name"), "unknown_event")
        .when(~is_well_formed, "malformed")
        .otherwise(ACCEPTED)
    )
    return routed_logs.withColumn("status", status).select(
        *logs.columns,
        "status",
        "emitter",
        F.when(is_canonical, F.col("contract_alias")).alias("contract_alias"),
        "table_name",
        "block_timestamp",
        F.when(F.col("status") == ACCEPTED, param_values).alias("param_values"),
    )


def select_accepted_events(classified_logs: DataFrame) -> DataFrame:
    """Return accepted logs as decoded events, with lowercase addresses and all parameters as strings."""
    return filter_without_pushdown(classified_logs, F.col("status") == ACCEPTED).select(
        "chain_id",
        "block_number",
        "log_index",
        "table_name",
        "block_hash",
        "block_timestamp",
        "tx_hash",
        F.col("emitter").alias("address"),
        "param_values",
    )


def decode(
    logs: DataFrame,
    headers: DataFrame,
    manifest: Manifest,
    tables: Iterable[EventTable],
) -> DataFrame:
    """Decode the given tables' events without writing anything. Child discovery runs only if a table needs it."""
    tables = list(tables)
    if any(table.alias in manifest.templates for table in tables):
        children = discover_children(logs, headers, manifest)
    else:
        children = create_literal_df(logs.sparkSession, [], CHILDREN_SCHEMA)
    events = select_accepted_events(
        classify_logs(logs.filter(has_topic_of(tables)), headers, manifest, children)
    )
    return events.filter(F.col("table_name").isin([table.name for table in tables]))


def _decode_payload(logs: DataFrame) -> tuple[Column, Column]:
    """Return expressions for a log's well-formedness and parameter values. Both need ``words`` and ``layout``."""
    if DECODED_COLUMN in logs.columns:
        return F.isnotnull(DECODED_COLUMN) | words.is_well_formed(), F.coalesce(
            DECODED_COLUMN, words.param_values()
        )
    return words.is_well_formed(), words.param_values()


def _build_broadcast_table(
    spark: SparkSession, manifest_rows: Iterable[dict], schema: str
) -> DataFrame:
    return F.broadcast(create_literal_df(spark, list(manifest_rows), schema))
