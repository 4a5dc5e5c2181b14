"""Liquidity reports: open exposure, provider positions, market share and vault quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import (
    magnitude_bucket,
    negate_exact,
    parse_amount,
    sum_or_zero,
)
from eventledger.functions.calendar import DAY, HOUR, WEEK, utc_week
from eventledger.functions.events import is_event
from eventledger.operators.joins import with_share
from eventledger.operators.ranking import rank_descending
from eventledger.sources.ledger import Ledger
from eventledger.views.intents import get_unfilled_intents
from eventledger.views.vaults import VAULT_KEY, flow_amount_exprs, filter_events, vaults

# Exclusive upper bound of each age bucket, in seconds.
AGE_BUCKETS = {"under_1h": HOUR, "under_1d": DAY, "under_7d": WEEK}
OLDEST_BUCKET = "older"

_SIZE_BUCKETS_PER_DIGIT = 8


def open_exposure_aging(ledger: Ledger) -> DataFrame:
    """Aggregate outstanding advances by vault and age bucket, as of the chain tip."""
    amount_exprs = flow_amount_exprs()
    advances = (
        filter_events(ledger.vault_events, "FastFilled", "ReimbursementRecorded")
        .filter("intent_id IS NOT NULL")
        .groupBy(*VAULT_KEY, "intent_id")
        .agg(
            (
                sum_or_zero(amount_exprs["advanced"])
                - sum_or_zero(amount_exprs["cleared"])
            ).alias("open_amount"),
            F.min(F.when(is_event("FastFilled"), F.col("block_timestamp"))).alias(
                "advanced_at"
            ),
        )
        .filter("open_amount > 0")
    )
    age = F.col("tip_timestamp") - F.col("advanced_at")
    bucket = F.coalesce(
        *[F.when(age < upper_bound, name) for name, upper_bound in AGE_BUCKETS.items()],
        F.lit(OLDEST_BUCKET)
    )
    return (
        advances.join(ledger.chain_heads, "chain_id")
        .groupBy(*VAULT_KEY, bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("advances"),
            F.sum("open_amount").alias("open_amount"),
            F.min("advanced_at").alias("oldest_timestamp"),
        )
    )


def share_changes(vault_events: DataFrame) -> DataFrame:
    """Return deposits and withdrawals with their ``holder`` and signed ``share_change``.

    Deposits are attributed to the share receiver and withdrawals to the share owner, not to the caller.
    """
    is_deposit = is_event("Deposit")
    shares = parse_amount("shares")
    holder = F.when(is_deposit, F.col("receiver")).otherwise(F.col("share_owner"))
    change_cols = {
        "holder": holder,
        "share_change": F.when(is_deposit, shares).otherwise(negate_exact(shares)),
    }
    return (
        filter_events(vault_events, "Deposit", "Withdraw")
        .withColumns(change_cols)
        .filter("holder IS NOT NULL")
    )


def lp_positions(ledger: Ledger) -> DataFrame:
    """Return each provider's deposits, withdrawals, shares and fraction of all positive share balances, per vault."""
    amount_exprs = flow_amount_exprs()
    positions = (
        share_changes(ledger.vault_events)
        .groupBy(*VAULT_KEY, "holder")
        .agg(
            sum_or_zero(amount_exprs["total_deposited"]).alias("deposited"),
            sum_or_zero(amount_exprs["total_withdrawn"]).alias("withdrawn"),
            sum_or_zero("share_change").alias("shares"),
        )
    )
    return with_share(positions, VAULT_KEY, "greatest(shares, 0)", "ownership").fillna(
        {"ownership": 0.0}
    )


def vault_market_share(ledger: Ledger) -> DataFrame:
    """Return each vault's fill count, volume, fees, volume share and volume rank per chain and week."""
    partition_cols = ("chain_id", "week")
    weekly_totals = (
        filter_events(ledger.vault_events, "FastFilled")
        .groupBy("chain_id", utc_week().alias("week"), "vault")
        .agg(
            F.count("*").alias("fill_count"),
            sum_or_zero(parse_amount("input_amount")).alias("volume"),
            sum_or_zero(parse_amount("fee_amount")).alias("fees"),
        )
    )
    ranked = rank_descending(
        weekly_totals, partition_cols, "volume", rank="volume_rank", share="share"
    )
    return ranked.select(*weekly_totals.columns, "share", "volume_rank")


def cheapest_vault_quote(ledger: Ledger) -> DataFrame:
    """Find the cheapest unpaused destination vault that can fill each unfilled intent within its maximum fee.

    Ties are broken by highest balance, then lowest id. Quotes are independent and ignore caps. To avoid a cross join
    with vaults, intents are joined by size bucket to a lookup table of disjoint amount ranges.
    """
    unfilled_intents = get_unfilled_intents(ledger).select(
        F.col("intent_id").alias("id"),
        "destination_chain_id",
        parse_amount("amount").alias("amount"),
        "max_fee_bps",
    )
    join_conditions = [
        F.col("chain_id") == F.col("destination_chain_id"),
        F.col("size_class") == magnitude_bucket("amount", _SIZE_BUCKETS_PER_DIGIT),
        F.expr(
            "amount > cheaper_up_to AND amount <= liquid_balance AND fee_bps <= max_fee_bps"
        ),
    ]
    quotes = unfilled_intents.join(
        _build_cheapest_vault_ranges(vaults(ledger)), join_conditions, "left"
    )
    return quotes.select(
        "id", "destination_chain_id", "amount", "vault", "fee_bps", "liquid_balance"
    )


def _build_cheapest_vault_ranges(vault_states: DataFrame) -> DataFrame:
    """Build a per-chain lookup of the cheapest vault for each amount range ``(cheaper_up_to, liquid_balance]``.

    Only the most liquid vault at each fee is kept, and only if its balance exceeds that of every cheaper vault. Fees
    are 16-bit, which bounds each chain's window partition. Each range is exploded into every size bucket it overlaps.
    """
    best_offer_expr = F.expr(
        "min(struct(0 - liquid_balance AS shallowness, id AS vault, liquid_balance)) AS offer"
    )
    offers = (
        vault_states.filter(
            "NOT paused AND liquid_balance >= 0 AND current_fee_bps IS NOT NULL"
        )
        .groupBy("chain_id", F.col("current_fee_bps").alias("fee_bps"))
        .agg(best_offer_expr)
        .select("chain_id", "fee_bps", "offer.vault", "offer.liquid_balance")
    )
    lower_fee_window = (
        Window.partitionBy("chain_id")
        .orderBy("fee_bps")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_bounds = [
        magnitude_bucket(bound, _SIZE_BUCKETS_PER_DIGIT)
        for bound in ("greatest(cheaper_up_to, 0)", "liquid_balance")
    ]
    return (
        offers.withColumn(
            "cheaper_up_to",
            F.ifnull(F.max("liquid_balance").over(lower_fee_window), F.lit(-1)),
        )
        .filter("liquid_balance > cheaper_up_to")
        .withColumn("size_class", F.explode(F.sequence(*bucket_bounds)))
    )
