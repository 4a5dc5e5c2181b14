"""Order-independent aggregation of events into one state row per key."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.operators.joins import union_all


@dataclass(frozen=True)
class Fold:
    """Specifies how each column of a fact table is aggregated per key. All aggregates ignore nulls.

    Every aggregate is associative and commutative, so the same definition works for batch views, streaming
    aggregations and incremental merges into stored state. It also lets Spark partially aggregate a hot key
    on the map side, before the shuffle.

    ``latest`` and ``earliest`` select each column's value independently, ordered by position. The position
    of the selected value is stored in ``<column>_position``.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns required by the aggregation."""
        ordered = (*self.latest, *self.earliest)
        return (
            *self.keys,
            *self.sums,
            *self.least,
            *self.greatest,
            *ordered,
            *(["position"] if ordered else []),
        )

    def of(self, facts: DataFrame, position: str = "position") -> DataFrame:
        """Aggregate batch or streaming facts into one state row per key."""
        return self._reduce(facts, lambda name: position)

    def merge(self, *states: DataFrame) -> DataFrame:
        """Merge partial aggregates into one state row per key."""
        return self._reduce(union_all(states), lambda name: f"`{name}_position`")

    def plus(self, **columns: tuple[str, ...]) -> "Fold":
        """Return a copy with additional keys or columns, passed by field name."""
        return replace(
            self,
            **{field: getattr(self, field) + names for field, names in columns.items()},
        )

    def _reduce(self, df: DataFrame, get_position: Callable[[str], str]) -> DataFrame:
        def build_agg(agg_sql: str, input_col: str, alias: str) -> Column:
            # Most fact rows are sparse. Without the filter, Spark rewrites every wide decimal sum for every row.
            return F.expr(
                f"{agg_sql} FILTER (WHERE `{input_col}` IS NOT NULL) AS `{alias}`"
            )

        agg_exprs = []
        for agg_func, names in (
            ("sum", self.sums),
            ("min", self.least),
            ("max", self.greatest),
        ):
            agg_exprs += [
                build_agg(f"{agg_func}(`{name}`)", name, name) for name in names
            ]
        for agg_func, names in (("max", self.latest), ("min", self.earliest)):
            for name in names:
                agg_exprs.append(
                    build_agg(
                        f"{agg_func}_by(`{name}`, {get_position(name)})", name, name
                    )
                )
                agg_exprs.append(
                    build_agg(
                        f"{agg_func}({get_position(name)})", name, f"{name}_position"
                    )
                )
        return df.groupBy(*self.keys).agg(*agg_exprs)
