"""Running aggregates for keys with too many rows to process in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventledger.functions.columns import integer_divide
from eventledger.functions.events import LOGS_PER_BLOCK
from eventledger.operators.fold import Fold

# A block holds a limited number of logs, so this bounds the rows per task. Lower it for chains with very large blocks.
SEGMENT_SETTING = "spark.eventledger.blocksPerSegment"
DEFAULT_BLOCKS_PER_SEGMENT = 512

_SEGMENT = "_segment"
_IS_OPENING = "_is_opening"


def get_blocks_per_segment(spark: SparkSession) -> int:
    """Return the number of blocks per segment configured for the session."""
    return int(spark.conf.get(SEGMENT_SETTING, str(DEFAULT_BLOCKS_PER_SEGMENT)))


def running(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = ("position",),
    segment: Column | None = None,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, without sending a whole key to one task.

    Each mapping goes from an output column name to its input, a column name or SQL expression:

    - ``sums``: the cumulative sum through the current row, null until the first non-null input;
    - ``latest``: the last non-null input through the current row (forward fill);
    - ``following``: the next row's input (lead), which must not be null; null on the last row;
    - ``totals``: the sum over all rows of the key.

    Each key's rows are split into segments, by default block ranges; ``segment`` must be non-decreasing in
    ``order``. Each segment is aggregated to one summary row, and a window over the summaries gives every segment
    an *opening* row that carries state from the key's other segments. The main window then runs per segment, starting
    from that row. A task therefore sees one segment of a key, or one row per segment, but never the full history.
    """
    sums, latest, following, totals = (
        dict(mapping or {}) for mapping in (sums, latest, following, totals)
    )
    if segment is None:
        segment = integer_divide(
            "position", get_blocks_per_segment(rows.sparkSession) * LOGS_PER_BLOCK
        )
    input_cols = {
        name: F.expr(expr)
        for name, expr in (sums | latest | following | totals).items()
    }
    rows = rows.withColumns({**input_cols, _SEGMENT: segment})

    segment_fold = Fold(
        (*keys, _SEGMENT),
        sums=(*sums, *totals),
        latest=tuple(latest),
        earliest=tuple(following),
    )
    summaries = segment_fold.of(
        rows, position=order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    )

    summary_window = Window.partitionBy(*keys).orderBy(_SEGMENT)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening_rows = summaries.select(
        *keys,
        _SEGMENT,
        F.lit(True).alias(_IS_OPENING),
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in latest
        ],
        *[F.lead(name).over(summary_window).alias(name) for name in following],
        *[F.sum(name).over(unbounded_window).alias(name) for name in totals],
    )

    row_window = Window.partitionBy(_SEGMENT, *keys).orderBy(
        F.asc_nulls_last(_IS_OPENING), *order
    )
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {
        **{name: F.sum(name).over(running_window) for name in sums},
        **{
            name: F.last(name, ignorenulls=True).over(running_window) for name in latest
        },
        **{
            name: F.coalesce(
                F.lead(name).over(row_window), F.first(name).over(running_window)
            )
            for name in following
        },
        **{name: F.first(name).over(running_window) for name in totals},
    }
    with_opening_rows = rows.unionByName(opening_rows, allowMissingColumns=True)
    return (
        with_opening_rows.withColumns(output_cols)
        .filter(F.isnull(_IS_OPENING))
        .drop(_SEGMENT, _IS_OPENING)
    )
