"""Fee policies, utilisation and tiered fees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventledger.functions.amounts import DIGITS_PATTERN

BPS = 10_000
TIERS = ("base", "mid", "high", "critical")

# View columns for the seven policy fields, in the order of the on-chain tuple.
FEE_COLUMNS = (
    "policy_baseFeeBps",
    "policy_midFeeBps",
    "policy_highFeeBps",
    "policy_criticalFeeBps",
)
THRESHOLD_COLUMNS = (
    "policy_midThresholdBps",
    "policy_highThresholdBps",
    "policy_criticalThresholdBps",
)
POLICY_COLUMNS = FEE_COLUMNS + THRESHOLD_COLUMNS


def parse_numeric_tuple(json_array: str) -> Column:
    """Parse a tuple stored as a JSON array of decimal strings into an array of BIGINT.

    Elements that are not decimal numbers become null. The whole array is null if the JSON is malformed.
    """
    cast_sql = f"CASE WHEN member RLIKE r'{DIGITS_PATTERN}' THEN try_cast(member AS bigint) END"
    return F.expr(
        f"transform(from_json({json_array}, 'array<string>'), member -> {cast_sql})"
    )


def flatten_tuple(array_column: str, names: Sequence[str]) -> dict[str, Column]:
    """Flatten the result of ``parse_numeric_tuple`` into one column per name; missing elements are null."""
    return {
        name: F.expr(f"get({array_column}, {index})")
        for index, name in enumerate(names)
    }


def utilisation_ratio(liquid: str, exposure: str) -> Column:
    """Return exposure in unrounded basis points of capital, or null unless capital is positive."""
    # Scale before casting to double to round only once. Beyond 34 digits that product overflows, so cast first.
    scaled = (
        f"coalesce(double(try_multiply({exposure}, {BPS})), double({exposure}) * {BPS})"
    )
    return F.expr(
        f"CASE WHEN {liquid} + {exposure} > 0 THEN {scaled} / double({liquid} + {exposure}) END"
    )


def utilisation_bps(ratio: str) -> Column:
    """Return the reported utilisation: the ratio rounded half to even, never clamped, or 0 if there is no capital."""
    return F.expr(f"coalesce(bigint(rint({ratio})), 0)")


def fee_tier(ratio: str) -> Column:
    """Return the index into ``TIERS`` of the highest tier whose threshold the unrounded ratio meets.

    Thresholds come from the row's policy columns. They need not be sorted, and a null threshold never matches.
    """
    tier_exprs = [
        f"if({ratio} >= {threshold}, {tier}, 0)"
        for tier, threshold in enumerate(THRESHOLD_COLUMNS, start=1)
    ]
    return F.expr(f"greatest({', '.join(tier_exprs)})")


def tier_fee_bps(tier: str) -> Column:
    """Look up a tier's fee in the row's policy columns."""
    return F.expr(f"array({', '.join(FEE_COLUMNS)})[{tier}]")
