"""Streaming fill monitors: intent-to-fill matching, sliding-window totals and expiry alerts.

None of these jobs uses a watermark. Spark's watermark is global across chains, so one block with a far-future timestamp
would drop on-time rows from every other chain. Instead, lateness is determined per row from its block and index times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventledger.functions.amounts import parse_amount
from eventledger.functions.calendar import HOUR, is_indexed_within
from eventledger.operators.fold import Fold
from eventledger.operators.joins import lookup_join, union_all
from eventledger.plans.upserts import merge_facts
from eventledger.session import cached, run_concurrently
from eventledger.sources.ledger import Ledger
from eventledger.sources.table_set import Draft, TableSet
from eventledger.streaming.feeds import publish_batches
from eventledger.views import intents
from eventledger.views.fills import INTENT_KEY
from eventledger.views.intents import DESTINATION
from eventledger.views.vaults import filter_events

MATCHABLE = "matchable"
ALERTS = "expiry_alerts"

_AT_RISK = "intents_at_risk"
_WINDOW_FOLD = Fold(
    keys=("chain_id", "window_start"),
    sums=("fill_count", "volume", "fees"),
    greatest=("top_fee_bps",),
)
_LATE_FILL_COLUMNS = (
    "chain_id",
    "block_number",
    "log_index",
    "block_timestamp",
    "indexed_at",
    "vault",
    "intent_id",
    "input_amount",
    "fee_amount",
    "fee_bps",
)


def match_fills(
    streams: Ledger,
    folder: str,
    delay_range: tuple[int, int] = (-60, HOUR),
    max_lateness: int = 6 * HOUR,
) -> DataStreamWriter:
    """Join intents to destination-chain fills within ``delay_range`` seconds and append them to ``fill_matches``.

    Rows indexed more than ``max_lateness`` seconds after their block are ignored, and either side may arrive first.
    Rows are buffered in ``matchable`` until the other stream's index time rules out any further on-time match. Each
    stream must therefore arrive in ``indexed_at`` order: the job fails on a row whose matches may already have been
    evicted. Micro-batches use batch joins, so Spark can split skewed partitions when an intent has many fills.
    """
    min_delay, max_delay = delay_range

    def select_on_time_events(events: DataFrame, *columns: str) -> DataFrame:
        time_columns = ("block_timestamp", "unix_seconds(indexed_at) AS indexed")
        return events.filter(is_indexed_within(max_lateness)).selectExpr(
            "intent_id", *time_columns, *columns
        )

    intent_stream = select_on_time_events(
        streams.intent_created,
        "'intent' AS side",
        f"{DESTINATION} AS chain_id",
        "chain_id AS source_chain_id",
        f"block_timestamp + {max_delay + max_lateness} AS partners_until",
    )
    fill_stream = select_on_time_events(
        filter_events(streams.vault_events, "FastFilled"),
        "'fill' AS side",
        "chain_id",
        "struct(block_number, log_index, vault, fee_bps) AS fill",
        f"block_timestamp + {max_lateness - min_delay} AS partners_until",
    )

    def join_intents(fills: DataFrame, terms: DataFrame) -> DataFrame:
        terms = terms.filter("side = 'intent'").selectExpr(
            *INTENT_KEY, "source_chain_id", "block_timestamp AS created"
        )
        joined = lookup_join(
            fills.filter("side = 'fill'").drop("source_chain_id"), terms, INTENT_KEY
        )
        columns = (
            "chain_id",
            "fill.block_number",
            "fill.log_index",
            "intent_id",
            "source_chain_id",
            "fill.vault",
        )
        with_delay = joined.selectExpr(
            *columns, "fill.fee_bps", "block_timestamp - created AS delay_seconds"
        )
        return with_delay.filter(F.col("delay_seconds").between(min_delay, max_delay))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            cursors = draft.notes.setdefault(
                "indexed_through", {"intent": 0, "fill": 0}
            )
            for side, min_ts, cursor in (
                batch.groupBy("side")
                .agg(F.min("block_timestamp"), F.max("indexed"))
                .collect()
            ):
                if min_ts + max_lateness < cursors[side]:
                    raise RuntimeError(
                        f"A timely {side} came out of order, after its partners may have been dropped."
                    )
                cursors[side] = max(cursors[side], cursor)
            draft.declare(MATCHABLE, batch.schema)
            state = draft.read(MATCHABLE)
            combined = state.union(batch)
            unexpired = combined.filter(
                f"partners_until >= if(side = 'fill', {cursors['intent']}, {cursors['fill']})"
            )
            writes = [
                lambda: draft.append(
                    "fill_matches",
                    join_intents(batch, combined).union(join_intents(state, batch)),
                ),
                lambda: draft.replace(MATCHABLE, unexpired),
            ]
            run_concurrently(draft.spark, writes)

    return publish_batches(
        union_all([intent_stream, fill_stream]), folder, process_batch
    )


def track_fill_windows(
    streams: Ledger,
    folder: str,
    length: int = HOUR,
    slide: int = HOUR // 4,
    max_lateness: int = HOUR,
) -> DataStreamWriter:
    """Maintain fill count, volume and fees per chain and sliding window in ``fill_windows``, including open windows.

    Each batch's totals are merged into the stored totals, so ``vault_events`` may arrive in any order. Fills indexed
    more than ``max_lateness`` seconds after their block are excluded and appended to ``late_fills`` in the same commit.
    """
    is_on_time = is_indexed_within(max_lateness)

    def process_batch(draft: Draft, fills: DataFrame) -> None:
        window = F.window(
            F.timestamp_seconds("block_timestamp"),
            f"{length} seconds",
            f"{slide} seconds",
        )
        with cached(fills):
            facts = (
                fills.filter(is_on_time)
                .withColumn("window", window)
                .select(
                    "chain_id",
                    F.unix_seconds("window.start").alias("window_start"),
                    F.lit(1).alias("fill_count"),
                    F.ifnull(parse_amount("input_amount"), F.lit(0)).alias("volume"),
                    F.ifnull(parse_amount("fee_amount"), F.lit(0)).alias("fees"),
                    F.col("fee_bps").alias("top_fee_bps"),
                )
            )
            writes = [
                lambda: merge_facts(draft, "fill_windows", _WINDOW_FOLD, facts),
                lambda: draft.append("late_fills", fills.filter(~is_on_time)),
            ]
            run_concurrently(draft.spark, writes)

    return publish_batches(
        filter_events(streams.vault_events, "FastFilled").select(*_LATE_FILL_COLUMNS),
        folder,
        process_batch,
    )


def track_expiry_alerts(streams: Ledger, folder: str) -> DataStreamWriter:
    """Maintain ``expiry_alerts``: intents past their deadline at the destination chain's tip with no on-time fill.

    ``state`` is ``filled_late``, ``settled`` or ``open``, in that order of precedence. Events may arrive in any order:
    a late-arriving fill that met the deadline retracts its alert. Intents that are not yet due stay in state and are
    alerted by the first batch after the tip passes their deadline, or by ``raise_due_alerts``.
    """
    terms = streams.intent_created.select(
        "intent_id",
        "chain_id",
        DESTINATION,
        parse_amount("amount").alias("amount"),
        "deadline",
    )
    facts = union_all(
        [
            intents.build_intent_facts(terms, DESTINATION),
            intents.build_outcome_time_facts(streams),
        ]
    )
    intent_states = intents.unpack_known_intents(
        intents.INCREMENTAL_FOLD.of(facts)
    ).selectExpr(
        "intent_id AS id",
        "chain_id",
        DESTINATION,
        "amount",
        "deadline",
        """CASE WHEN fill <= deadline THEN NULL WHEN fill IS NOT NULL THEN 'filled_late'
                WHEN settlement IS NOT NULL THEN 'settled' ELSE 'open' END AS state""",
    )

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        with cached(updates):
            at_risk = draft.upsert(_AT_RISK, updates, ["id"], withdrawn="state IS NULL")
            _publish_due_alerts(draft, streams.chain_heads, at_risk, updates)

    return publish_batches(intent_states, folder, process_batch, "update")


def raise_due_alerts(chain_heads: DataFrame, folder: str) -> None:
    """Publish alerts for deadlines that newer chain tips have passed. Run while ``track_expiry_alerts`` is stopped."""
    tables = TableSet(chain_heads.sparkSession, folder)
    if _AT_RISK in tables:
        with tables.draft() as draft:
            empty_df = draft.read(_AT_RISK).limit(0)
            _publish_due_alerts(draft, chain_heads, empty_df, empty_df)


def _publish_due_alerts(
    draft: Draft, chain_heads: DataFrame, at_risk: DataFrame, updates: DataFrame
) -> None:
    """Upsert alerts for the batch's intents overdue at the previous tips, and for all that have become due since."""
    old_tips = draft.marks("tips")
    draft.raise_marks(
        "tips",
        dict(chain_heads.groupBy("chain_id").max("tip_timestamp").dropna().collect()),
    )

    def is_due(tips: dict[int, int]) -> str:
        return (
            " OR ".join(
                f"{DESTINATION} = {chain} AND deadline < {tip}"
                for chain, tip in tips.items()
            )
            or "false"
        )

    alerts = at_risk.filter(is_due(old_tips))
    if (new_tips := draft.marks("tips")) != old_tips:
        alerts = alerts.union(
            draft.read(_AT_RISK).filter(
                f"({is_due(new_tips)}) AND NOT ({is_due(old_tips)})"
            )
        )
    draft.upsert(ALERTS, alerts, ["id"], gone=updates)
