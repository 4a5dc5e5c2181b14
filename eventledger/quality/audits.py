"""Audit an index for silently missing data and inconsistent events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.calendar import HOUR
from eventledger.functions.columns import labels_where
from eventledger.functions.events import is_event
from eventledger.index.routing import LOG_KEY, first_topic
from eventledger.operators.joins import lookup_join, union_all
from eventledger.operators.ranking import exact_percentiles
from eventledger.sources.ledger import Ledger
from eventledger.sources.schemas import EVENT_SCHEMAS
from eventledger.views.fills import INTENT_KEY, SWAP_EVENTS
from eventledger.views.settlements import OUTCOMES, PROOF_EVENT
from eventledger.views.vaults import filter_events

# The uint256 columns of each event table.
UINT256_COLUMNS = {
    "intent_created": ("amount", "nonce", "target_min_out"),
    "vault_events": (
        "input_amount",
        "output_amount",
        "fee_amount",
        "amount_out",
        "usdc_delivered",
        "assets",
        "shares",
        "amount_received",
        "exposure_cleared",
        "to_protocol",
        "to_lps",
    ),
    "receiver_events": ("amount",),
    "token_transfers": ("amount",),
}

# Conditions under which a fill violates its intent's terms. The split check uses subtraction to avoid overflow.
FILL_RULES = {
    "wrong_chain": "chain_id <> terms.destination_chain_id",
    "wrong_recipient": "recipient <> terms.recipient",
    "wrong_amount": "input_amount <> terms.amount",
    "fee_above_max": "fee_bps > terms.max_fee_bps",
    "after_deadline": "block_timestamp > terms.deadline",
    "bad_split": "input_amount - output_amount <> fee_amount",
}


def overflow_audit(ledger: Ledger) -> DataFrame:
    """Count values that fail numeric conversion and are excluded from sums, per chain and uint256 column."""

    def audit_table(table: str) -> DataFrame:
        column_stats = []
        for column in UINT256_COLUMNS[table]:
            overflow_block = F.when(
                F.isnotnull(column) & parse_amount(column).isNull(),
                F.col("block_number"),
            )
            column_stats.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.count(column).alias("value_count"),
                    F.count(overflow_block).alias("overflow_count"),
                    F.min(overflow_block).alias("first_overflow_block"),
                )
            )
        per_chain = (
            ledger[table]
            .groupBy("chain_id")
            .agg(F.array(*column_stats).alias("findings"))
        )
        return per_chain.select(
            "chain_id", F.lit(table).alias("source_table"), F.inline("findings")
        )

    return union_all(map(audit_table, UINT256_COLUMNS))


def indexing_delay(ledger: Ledger) -> DataFrame:
    """Compute exact indexing delay percentiles per chain and event table, in seconds since block time, rounded up.

    ``over_1h`` and ``over_6h`` count the rows that a stream would treat as late data at those lateness thresholds.
    """
    delay = "unix_seconds(indexed_at + INTERVAL 999999 MICROSECONDS) - block_timestamp AS delay"
    delays = union_all(
        ledger[name].selectExpr("chain_id", f"'{name}' AS source_table", delay)
        for name in EVENT_SCHEMAS
    )
    late_counts = [
        F.expr(f"sum(if(delay > {hours * HOUR}, row_count, 0)) AS over_{hours}h")
        for hours in (1, 6)
    ]
    summary = exact_percentiles(
        delays,
        ["chain_id", "source_table"],
        "delay",
        (50, 90, 99, 99.9, 100),
        late_counts,
    )
    percentiles = [f"{name} AS delay_{name}" for name in ("p50", "p90", "p99", "p999")]
    return summary.selectExpr(
        "chain_id",
        "source_table",
        "row_count",
        *percentiles,
        "p100 AS delay_max",
        "over_1h",
        "over_6h",
    )


def topic_coverage(ledger: Ledger) -> DataFrame:
    """Report whether an ABI declares each ``topic0`` in a chain's deduplicated logs, to detect outdated ABIs."""
    topic = F.ifnull(first_topic(), F.lit("none")).alias("topic0")
    observed = (
        ledger.raw_logs.select(
            *LOG_KEY, "block_number", F.lower("address").alias("emitter"), topic
        )
        .distinct()
        .groupBy("chain_id", "topic0")
        .agg(
            F.count("*").alias("log_count"),
            F.count_distinct("emitter").alias("emitters"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )
    declarations = ledger["abi_events"].groupBy("topic0")
    declared = declarations.agg(
        F.bool_or("listed").alias("listed"),
        F.min("event_name").alias("event_name"),
        F.sort_array(F.collect_set("abi_name")).alias("abi_names"),
    )
    return observed.join(declared, "topic0", "left").selectExpr(
        *observed.columns,
        "abi_names IS NOT NULL AS declared",
        "listed IS TRUE AS listed",
        "event_name",
        "coalesce(abi_names, array()) AS abi_names",
    )


def fill_terms_audit(ledger: Ledger) -> DataFrame:
    """Return one row per fill and violated rule in ``FILL_RULES``. Comparisons with null are not violations."""
    terms = F.struct(
        "destination_chain_id",
        "recipient",
        parse_amount("amount").alias("amount"),
        "max_fee_bps",
        "deadline",
    )
    amounts = {
        name: parse_amount(name)
        for name in ("input_amount", "output_amount", "fee_amount")
    }
    fills = filter_events(ledger.vault_events, "FastFilled").withColumns(amounts)
    violated_rules = labels_where(
        {rule: F.expr(condition) for rule, condition in FILL_RULES.items()}
    )
    return lookup_join(
        fills,
        ledger.intent_created.select("intent_id", terms.alias("terms")),
        ["intent_id"],
    ).select(
        "chain_id",
        "block_number",
        "log_index",
        F.explode(violated_rules).alias("rule"),
        "intent_id",
        "vault",
    )


def orphan_activity(ledger: Ledger) -> DataFrame:
    """Find events whose intent, fill or settlement is not indexed, which indicates a gap or an unindexed chain."""
    output_columns = (
        "chain_id",
        "block_number",
        "log_index",
        "event_name",
        "address",
        "intent_id",
    )

    def select_events(df: DataFrame, *event_names: str) -> DataFrame:
        return df.filter(is_event(*event_names)).selectExpr(*output_columns)

    def find_orphans(df: DataFrame, parent_keys: DataFrame, problem: str) -> DataFrame:
        unmatched = lookup_join(df, parent_keys, parent_keys.columns, "left_anti")
        return unmatched.selectExpr(*output_columns, f"'{problem}' AS problem")

    fills = select_events(ledger.vault_events, "FastFilled")
    settlements = select_events(ledger.receiver_events, *OUTCOMES)
    post_fill_events = select_events(
        ledger.vault_events, "ReimbursementRecorded", "FeesAccrued", *SWAP_EVENTS
    )
    proofs = select_events(ledger.receiver_events, PROOF_EVENT)
    return union_all(
        [
            find_orphans(
                fills.union(settlements),
                ledger.intent_created.select("intent_id"),
                "unknown_intent",
            ),
            find_orphans(
                post_fill_events,
                fills.select(*INTENT_KEY, "address").distinct(),
                "no_fill",
            ),
            find_orphans(
                proofs, settlements.select(*INTENT_KEY).distinct(), "no_settlement"
            ),
        ]
    )
