"""Exact arithmetic on token amounts.

A uint256 needs 78 digits, but Spark's maximum decimal precision is 38. Amounts are therefore stored as decimal
strings, and arithmetic uses their parsed *numeric* value, which is null on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,0)"

# ASCII digits only. A cast alone would also accept signs, spaces and exponents.
DIGITS_PATTERN = r"\A[0-9]+\z"
_MAX_38_DIGITS_PATTERN = r"\A0*[0-9]{1,38}\z"


def parse_amount(column: str) -> Column:
    """Parse a uint256 string as a decimal; return null unless it is ASCII digits with a value below 10^38."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_MAX_38_DIGITS_PATTERN}' THEN CAST({column} AS {AMOUNT}) END"
    )


def negate_exact(amount: Column) -> Column:
    """Negate an amount. Spark's unary minus rounds decimals to 34 digits; subtraction is exact."""
    return F.lit(0) - amount


def coalesce_zero(value: str) -> Column:
    """Replace null with 0."""
    return F.expr(f"coalesce({value}, 0)")


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of a group's non-null values, or 0 if there are none."""
    return F.ifnull(F.sum(value), F.lit(0))


def bps_of(amount: str, bps: str, round_up: bool = False) -> Column:
    """Return ``bps`` basis points of a non-negative amount, or null if the result is 10^38 or more.

    The result is exact apart from rounding to an integer. The last four digits are scaled separately because
    multiplying the full amount could overflow the decimal type.
    """
    digits = f"lpad(string({amount}), 38, '0')"
    high_product = f"try_multiply(CAST(left({digits}, 34) AS {AMOUNT}), {bps})"
    return F.expr(
        f"try_add({high_product}, (bigint(right({digits}, 4)) * {bps} + {9999 if round_up else 0}) div 10000)"
    )


def magnitude_bucket(amount: str, buckets_per_decade: int = 1) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing for non-negative amounts."""
    return F.expr(f"floor(log10(double({amount}) + 1) * {buckets_per_decade})")
