"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: str, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.expr(f"({dividend}) div {divisor}")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0.

    Decimal division would keep only six decimal places.
    """
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true; a null condition counts as false."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
