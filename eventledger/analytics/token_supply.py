"""Daily token supply and arbitrary-precision token balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions import wide
from eventledger.functions.amounts import (
    AMOUNT,
    DIGITS_PATTERN,
    parse_amount,
    sum_or_zero,
)
from eventledger.functions.calendar import utc_day
from eventledger.functions.events import ZERO_ADDRESS
from eventledger.sources.ledger import Ledger
from eventledger.views import tokens
from eventledger.views.tokens import TOKEN_KEY


def token_supply_daily(ledger: Ledger) -> DataFrame:
    """Return transfers, mints, burns, supply and exact holder count per token and active day.

    The holder count is a running sum: an address contributes +1 on the day its balance becomes positive and -1 on
    the day it stops being positive. Both windows run over daily aggregates, so a partition has at most one row per day.
    """
    amount = F.col("amount")
    is_zero_address = F.col("holder") == ZERO_ADDRESS
    is_sender = F.expr("holder = from_address")
    is_receiver = F.expr("holder = to_address")
    daily_by_holder = (
        tokens.compute_balance_changes(ledger.token_transfers)
        .groupBy(*TOKEN_KEY, "holder", utc_day().alias("day"))
        .agg(
            sum_or_zero("change").alias("change"),
            F.count_if(is_receiver).alias("transfer_count"),
            sum_or_zero(F.when(is_zero_address & is_sender, amount)).alias("minted"),
            sum_or_zero(F.when(is_zero_address & is_receiver, amount)).alias("burned"),
        )
    )

    def cumulative_window(*keys: str):
        return (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    metric_columns = ("transfer_count", "minted", "burned")
    daily_by_token = (
        daily_by_holder.withColumn(
            "balance", F.sum("change").over(cumulative_window("holder", *TOKEN_KEY))
        )
        .groupBy(*TOKEN_KEY, "day")
        .agg(
            *[F.sum(name).alias(name) for name in metric_columns],
            sum_or_zero(
                F.when(
                    ~is_zero_address, F.expr("int(balance > 0) - int(balance > change)")
                )
            ).alias("new_holders"),
        )
    )
    return daily_by_token.select(
        *TOKEN_KEY,
        "day",
        *metric_columns,
        F.sum(F.expr("minted - burned"))
        .over(cumulative_window(*TOKEN_KEY))
        .alias("supply"),
        F.sum("new_holders").over(cumulative_window(*TOKEN_KEY)).alias("holders"),
    )


def wide_token_balances(ledger: Ledger) -> DataFrame:
    """Return each holder's exact balance as a decimal string, and its count of transfers that overflow 38 digits.

    Amounts are split into limbs that Spark sums as ordinary decimals, and carries are propagated once per holder.
    The list collected for a holder has one sum per limb, so five values for 256-bit amounts.
    """
    amount = F.col("amount")
    transfers = ledger.token_transfers.withColumn(
        "amount", F.when(amount.rlike(DIGITS_PATTERN), amount).otherwise("0")
    )
    limbs = (
        tokens.explode_holders(
            transfers.withColumn("is_wide", parse_amount("amount").isNull())
        )
        .filter(F.col("holder") != ZERO_ADDRESS)
        .withColumn("place", F.explode(wide.limb_indices("amount")))
    )
    limb_sums = limbs.groupBy(*tokens.BALANCE_AGGREGATION.keys, "place").agg(
        F.sum(
            (F.col("direction") * wide.extract_limb("amount", "place")).cast(AMOUNT)
        ).alias("limb_sum"),
        F.expr("count_if(is_wide AND place = 0) AS wide_transfers"),
    )
    holders = limb_sums.groupBy(*tokens.BALANCE_AGGREGATION.keys).agg(
        F.expr(
            "sort_array(collect_list(struct(place, limb_sum))).limb_sum AS limb_sums"
        ),
        F.sum("wide_transfers").alias("wide_transfers"),
    )
    return holders.select(
        *tokens.BALANCE_AGGREGATION.keys,
        wide.limb_sums_to_text("limb_sums").alias("balance"),
        "wide_transfers",
    )
