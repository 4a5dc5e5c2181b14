"""Arbitrary-precision integer sums.

Decimal strings are split into 18-digit *limbs*, least significant first. Limbs with the same index are summed as
ordinary decimals, which can hold the sum of 10^20 limbs. Carries are propagated only when converting back to a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventledger.functions.amounts import AMOUNT

_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS


def limb_indices(digits: str) -> Column:
    """Return the array of limb indices 0, 1, ... for a decimal string."""
    return F.expr(f"sequence(0, int((length({digits}) - 1) div {_LIMB_DIGITS}))")


def extract_limb(digits: str, index: str) -> Column:
    """Extract the limb at ``index`` from a decimal string as a BIGINT."""
    return F.expr(
        f"bigint(right(left({digits}, length({digits}) - {index} * {_LIMB_DIGITS}), {_LIMB_DIGITS}))"
    )


def limb_sums_to_text(sums: str) -> Column:
    """Convert signed limb sums, least significant first, to a decimal string without leading zeros."""
    # The final carry is negative if and only if the total is. In that case, format the negated total with a minus sign.
    return F.expr(
        f"""CASE
        WHEN size({sums}) = 1 THEN string({sums}[0])
        ELSE coalesce({_propagate_carries_sql(sums, "+")}, '-' || {_propagate_carries_sql(sums, "-")}) END"""
    )


def _propagate_carries_sql(sums: str, sign: str) -> str:
    value = f"(done.carry {sign} limb)"
    remainder = f"pmod({value}, {_LIMB_BASE})"
    return f"""aggregate(
        {sums},
        struct(CAST(0 AS {AMOUNT}) AS carry, '' AS text),
        (done, limb) -> struct(
            CAST(({value} - {remainder}) / {_LIMB_BASE} AS {AMOUNT}) AS carry,
            lpad(string({remainder}), {_LIMB_DIGITS}, '0') || done.text AS text),
        done -> if(done.carry < 0, NULL, regexp_replace(string(done.carry) || done.text, '^0+(?=.)', '')))"""
