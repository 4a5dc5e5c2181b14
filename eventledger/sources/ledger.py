"""A single interface to the input tables that jobs read."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventledger.operators.joins import union_all
from eventledger.sources import files
from eventledger.sources.schemas import (
    ENVELOPE,
    EVENT_SCHEMAS,
    IMPLIED_COLUMNS,
    SCHEMAS,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of configuration rows.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and starts no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _table_property(name: str) -> property:
    return property(lambda ledger: ledger[name], doc=f"The ``{name}`` table.")


class Ledger:
    """Decoded event tables and supporting input tables for any number of chains.

    Tables are loaded lazily, so a job requires only the tables it reads. They may be batch or streaming DataFrames.
    """

    intent_created = _table_property("intent_created")
    vault_created = _table_property("vault_created")
    vault_events = _table_property("vault_events")
    receiver_events = _table_property("receiver_events")
    control_events = _table_property("control_events")
    token_transfers = _table_property("token_transfers")
    chain_heads = _table_property("chain_heads")
    raw_logs = _table_property("raw_logs")
    block_headers = _table_property("block_headers")
    lookups = _table_property("lookups")

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Ledger":
        """Create a ledger that reads its tables from ``<folder>/<table>.parquet``."""
        return cls(lambda name: read_table(spark, folder, name))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Ledger":
        """Create a ledger from the given DataFrames."""
        return cls(tables.__getitem__)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """Return a new ledger with the given tables added or replaced."""
        return Ledger(lambda name: tables[name] if name in tables else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __contains__(self, name: str) -> bool:
        try:
            return self[name] is not None
        except (KeyError, FileNotFoundError):
            return False

    def restrict(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Ledger":
        """Return a new ledger with ``filter_fn`` applied to each event table."""
        return Ledger(
            lambda name: filter_fn(self[name]) if name in EVENT_SCHEMAS else self[name]
        )

    def as_of(self, head_col: str) -> "Ledger":
        """Keep events at or before each chain's ``tip`` or ``finalized`` block. Chains without a head are excluded."""
        cutoffs_df = self.chain_heads.select("chain_id", F.col(head_col).alias("as_of"))
        return self.restrict(
            lambda df: df.join(cutoffs_df, "chain_id")
            .where("block_number <= as_of")
            .drop("as_of")
        )

    def on_chain(self, chain_id: int) -> "Ledger":
        """Filter the event tables and ``chain_heads`` to a single chain."""
        chain_filter = f"chain_id = {chain_id:d}"
        filtered_ledger = self.restrict(lambda df: df.where(chain_filter))
        return filtered_ledger.with_tables(
            chain_heads=self.chain_heads.where(chain_filter)
        )

    def labelled(self, name: str) -> DataFrame:
        """Return an event table with ``contract_alias`` and ``event_name`` columns, added as literals if not stored."""
        implied_columns = IMPLIED_COLUMNS.get(name, {})
        return self[name].select(
            "*",
            *[F.lit(value).alias(column) for column, value in implied_columns.items()],
        )

    def activity(self) -> DataFrame:
        """Union the envelope columns of all six event tables, omitting event parameters."""
        return union_all(
            self.labelled(name).select(*ENVELOPE) for name in EVENT_SCHEMAS
        )
