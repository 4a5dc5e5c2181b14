"""Pro rata allocation of vault fees to liquidity providers, without joining fees to holders.

A cumulative fee per share is computed for each vault. Between two of their consecutive deposits or withdrawals, a
holder earns their share balance multiplied by the increase in that value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.analytics.liquidity import share_changes
from eventledger.functions.amounts import AMOUNT, parse_amount
from eventledger.operators.joins import union_all
from eventledger.operators.running import running
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.views.vaults import VAULT_KEY, filter_events

UNALLOCATED = "unallocated"

_HOLDER_KEY = (*VAULT_KEY, "holder")
# The fee per share ranges from 10^-38 to 10^38, so a sum of doubles would lose small rates to rounding after a large
# one. Split each rate into fixed-point limbs (integer multiples of these units) that add and subtract exactly.
_PART_BITS = 62
_UNITS = {
    f"per_share_{limb_index}": 2.0 ** (_PART_BITS * (limb_index - 3))
    for limb_index in range(6)
}
_TOTALS = (*_UNITS, "fees")


def lp_fee_earnings(ledger: Ledger) -> DataFrame:
    """Return ``fees_earned`` and the number of fee accruals per vault and holder, including former holders.

    Each fee is allocated pro rata to holders with a positive share balance immediately before it accrues. Fees with
    no eligible holders are assigned to the ``unallocated`` holder.
    """
    events = ledger.vault_events
    spark = events.sparkSession
    changes = share_changes(events).selectExpr(
        *_HOLDER_KEY, "position", "coalesce(share_change, 0) AS change"
    )
    balances = running(changes, _HOLDER_KEY, sums={"shares": "change"}).selectExpr(
        "*", "greatest(shares, 0) AS held"
    )
    holdings = balances.selectExpr(
        *_HOLDER_KEY, "position", "held", "held - greatest(shares - change, 0) AS gain"
    )
    fees = filter_events(events, "FeesAccrued").select(
        *VAULT_KEY, "position", parse_amount("to_lps").cast("double").alias("fee")
    )

    with files.scratch_folder(spark, "earnings") as scratch_dir:
        timeline = files.materialize(
            union_all([holdings, fees.filter("fee IS NOT NULL")]), scratch_dir
        )
        pool_totals = files.materialize(
            running(timeline, VAULT_KEY, sums={"pool": "coalesce(gain, 0)"}),
            scratch_dir,
        )
        rate_expr = "coalesce(try_divide(fee, double(pool)), 0)"
        sum_exprs = {
            name: f"CAST(bigint({rate_expr} / {unit}D % {2.0**_PART_BITS}D) AS {AMOUNT})"
            for name, unit in _UNITS.items()
        }
        sum_exprs["fees"] = "int(fee IS NOT NULL AND pool > 0)"
        accruals = running(
            pool_totals,
            VAULT_KEY,
            sums=sum_exprs,
            totals={f"final_{name}": expr for name, expr in sum_exprs.items()},
        )
        accruals = files.materialize(
            accruals.filter("fee IS NULL OR pool = 0"),
            files.new_work_path(spark, "earnings"),
        )

    holding_periods = running(
        accruals.filter("fee IS NULL"),
        _HOLDER_KEY,
        following={f"next_{name}": name for name in _TOTALS},
    )
    delta_exprs = {
        name: f"(coalesce(next_{name}, final_{name}) - {name})" for name in _TOTALS
    }
    per_share_expr = " + ".join(
        f"double({delta_exprs[name]}) * {unit}D" for name, unit in _UNITS.items()
    )
    allocated_fees = holding_periods.selectExpr(
        *_HOLDER_KEY,
        f"double(held) * ({per_share_expr}) AS fee",
        f"if(held > 0, {delta_exprs['fees']}, 0) AS fees",
    )
    unallocated_fees = accruals.filter("fee IS NOT NULL").selectExpr(
        *VAULT_KEY, f"'{UNALLOCATED}'", "fee", "1"
    )
    by_holder = allocated_fees.union(unallocated_fees).groupBy(*_HOLDER_KEY)
    return by_holder.agg(
        F.sum("fee").alias("fees_earned"), F.sum("fees").alias("fee_count")
    )
