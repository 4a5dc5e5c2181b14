"""Batched point lookups. Each resolves one route's requests in ``lookups`` with a join, deduplicating retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.events import parse_entity_id, table_name
from eventledger.operators.joins import build_key_filter, lookup_join, union_all
from eventledger.sources.block_ranges import BlockRanges
from eventledger.sources.ledger import Ledger
from eventledger.sources.schemas import ENVELOPE, EVENT_SCHEMAS
from eventledger.views import tokens
from eventledger.views.fills import INTENT_KEY, get_first_fills
from eventledger.views.vaults import vaults

_POSITION = ("chain_id", "block_number", "log_index")


def vault_state(ledger: Ledger) -> DataFrame:
    """Look up vaults by address, returning a ``found`` flag and the current state for each request."""
    requests = get_route_requests(ledger, "vault", "id")
    filter_requested = build_key_filter(
        requests.selectExpr("chain_id", "id AS vault").dropna()
    )
    events = filter_requested(ledger.vault_events.withColumn("vault", F.col("address")))
    states = vaults(
        Ledger.of(
            vault_created=filter_requested(ledger.vault_created), vault_events=events
        )
    )
    joined = lookup_join(
        requests.distinct(), _with_found_flag(states), ["chain_id", "id"], "left"
    )
    return joined.selectExpr(
        "request_id",
        "found IS TRUE AS found",
        "if(found, id, NULL) AS id",
        "label",
        "liquid_balance",
        "outstanding_exposure",
        "utilisation_bps",
        "current_fee_bps",
        "paused",
        "updated_at_block",
    )


def fill_for_intent(ledger: Ledger) -> DataFrame:
    """Look up each requested intent's earliest fill on the requested chain, with a ``found`` flag."""
    requests = get_route_requests(ledger, "fill", "intent_id")
    events = build_key_filter(requests.select(*INTENT_KEY).dropna())(
        ledger.vault_events
    )
    joined = lookup_join(
        requests.distinct(),
        _with_found_flag(get_first_fills(events)),
        INTENT_KEY,
        "left",
    )
    return joined.selectExpr(
        "request_id",
        "found IS TRUE AS found",
        "id",
        "vault",
        "fee_bps",
        "delivered_via",
    )


def entity_by_id(ledger: Ledger) -> DataFrame:
    """Look up the event for each requested entity id, with status ``bad_request``, ``not_found`` or ``found``."""
    requests = get_route_requests(ledger, "entity", "id").withColumns(
        parse_entity_id("id")
    )
    positions = requests.select(*_POSITION).dropna()
    filtered_ledger = ledger.restrict(BlockRanges.around(positions).select).restrict(
        build_key_filter(positions)
    )
    events = union_all(
        _with_params_json(filtered_ledger.labelled(name)) for name in EVENT_SCHEMAS
    )
    event = F.struct(
        table_name().alias("table_name"),
        "tx_hash",
        "address",
        "block_timestamp",
        "params_json",
    )
    deduplicated = events.groupBy(*_POSITION).agg(F.min(event).alias("event"))
    return lookup_join(requests.distinct(), deduplicated, _POSITION, "left").selectExpr(
        "request_id",
        """CASE WHEN chain_id IS NULL OR block_number IS NULL THEN 'bad_request'
                WHEN event IS NULL THEN 'not_found' ELSE 'found' END AS status""",
        *[
            f"event.{name}"
            for name in (
                "table_name",
                "address",
                "tx_hash",
                "block_timestamp",
                "params_json",
            )
        ],
    )


def balance_lookup(ledger: Ledger) -> DataFrame:
    """Look up each requested address's balance of every token it has sent or received on the requested chain."""
    requests = get_route_requests(ledger, "balance", "holder")
    holder_key = ["chain_id", "holder"]
    holder_facts = build_key_filter(requests.select(holder_key).dropna())(
        tokens.balance_facts(ledger.token_transfers)
    )
    joined = lookup_join(
        requests.distinct(),
        tokens.select_balance_columns(tokens.BALANCE_AGGREGATION.of(holder_facts)),
        holder_key,
    )
    return joined.select("request_id", "token", "holder", "balance")


def get_route_requests(ledger: Ledger, route: str, arg_alias: str) -> DataFrame:
    """Return a route's requests, including retries, with ``arg`` trimmed, lowercased and renamed to ``arg_alias``."""
    requests = ledger.lookups.filter(F.col("route") == route)
    return requests.select(
        "request_id", "chain_id", F.lower(F.trim("arg")).alias(arg_alias)
    )


def _with_found_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("found", F.lit(True))


def _with_params_json(events: DataFrame) -> DataFrame:
    param_columns = [name for name in events.columns if name not in ENVELOPE]
    json_expr = (
        "params"
        if param_columns == ["params"]
        else f"to_json(struct({', '.join(param_columns)}))"
    )
    return events.selectExpr(*ENVELOPE, f"{json_expr} AS params_json")
