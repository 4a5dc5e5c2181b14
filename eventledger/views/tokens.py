"""Token balances, derived from transfer events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import negate_exact, parse_amount, coalesce_zero
from eventledger.functions.events import ZERO_ADDRESS
from eventledger.operators.fold import Fold
from eventledger.sources.ledger import Ledger

TOKEN_KEY = ("chain_id", "token")
BALANCE_AGGREGATION = Fold(
    keys=(*TOKEN_KEY, "holder"),
    sums=("balance", "transfer_count"),
    greatest=("last_block",),
)


def token_balances(ledger: Ledger) -> DataFrame:
    """Return the balance for each token and holder: parsed amounts received minus those sent.

    Zero and negative balances are kept; a balance is negative when it was funded before the first indexed block.
    """
    return select_balance_columns(
        BALANCE_AGGREGATION.of(balance_facts(ledger.token_transfers))
    )


def explode_holders(token_transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per ``holder`` (sender and receiver), including the zero address.

    ``direction`` is 1 for the receiver, -1 for the sender, and 0 for the single row of a self-transfer.
    """
    holder_expr = "explode(if(from_address = to_address, array(to_address), array(from_address, to_address))) AS holder"
    direction = F.expr("int(holder = to_address) - int(holder = from_address)")
    return token_transfers.selectExpr("*", "address AS token", holder_expr).withColumn(
        "direction", direction
    )


def compute_balance_changes(token_transfers: DataFrame) -> DataFrame:
    """Return the ``explode_holders`` rows with the parsed ``amount`` and the holder's signed balance ``change``."""
    amount = F.col("amount")
    direction = F.col("direction")
    change = F.when(direction > 0, amount).when(direction < 0, negate_exact(amount))
    return explode_holders(
        token_transfers.withColumn("amount", parse_amount("amount"))
    ).withColumn("change", change)


def balance_facts(token_transfers: DataFrame) -> DataFrame:
    """Build the input to ``BALANCE_AGGREGATION``, excluding the zero address, which marks mints and burns."""
    changes = compute_balance_changes(token_transfers).filter(
        F.col("holder") != ZERO_ADDRESS
    )
    return changes.selectExpr(
        *BALANCE_AGGREGATION.keys,
        "change AS balance",
        "1 AS transfer_count",
        "block_number AS last_block"
    )


def select_balance_columns(aggregated_df: DataFrame) -> DataFrame:
    """Build the ``token_balances`` view from ``BALANCE_AGGREGATION`` output, replacing null balances with zero."""
    return aggregated_df.withColumn("balance", coalesce_zero("balance"))
