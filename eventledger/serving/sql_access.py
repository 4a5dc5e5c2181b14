"""Spark SQL access to event tables, entity views and user-defined views."""

import json
import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.index.typed import TOKEN_TRANSFER, ledger_to_typed
from eventledger.session import run_concurrently, settings
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.views.catalog import ENTITY_VIEWS
from eventledger.views.intents import cross_chain_intents
from eventledger.views.tokens import token_balances

PROVENANCE_COLUMN = "_provenance"

# Maps each relation name exposed to SQL to a function that builds its DataFrame.
Relations = Mapping[str, Callable[[], DataFrame]]

_INSPECTION_PATTERN = re.compile(
    r"(?:\s|--[^\n]*\n)*(?:(?P<listing>(?:DESC|DESCRIBE|SHOW)\b.*)"
    r"|(?P<explain>EXPLAIN(?:\s+(?:EXTENDED|FORMATTED|COST|CODEGEN))?)\b(?P<query>.*))",
    re.IGNORECASE | re.DOTALL,
)
_VIEW_FILE_PATTERN = re.compile(r"(?:\d+[-_])?(\w+)\.sql")
_CREATE_VIEW_PATTERN = re.compile(
    r"\A(?:\s|--[^\n]*\n)*CREATE\s+(?:OR\s+REPLACE\s+)?VIEW\s+(\w+)\s+AS\b",
    re.IGNORECASE,
)


class RejectedStatementError(ValueError):
    """Raised when the SQL text is not a single read-only statement."""


class QueryResult(NamedTuple):
    """Query result rows and their provenance: the ``as_of`` and ``sealed_through`` blocks of each chain."""

    rows: DataFrame
    provenance: DataFrame

    def stamped(self) -> DataFrame:
        """Add a ``_provenance`` column containing every chain's provenance as JSON, preserving row order."""
        chains = [row.asDict() for row in self.provenance.orderBy("chain_id").collect()]
        return self.rows.select(
            "*",
            F.lit(json.dumps(chains, separators=(",", ":"))).alias(PROVENANCE_COLUMN),
        )


def relations(ledger: Ledger, manifest: Manifest) -> Relations:
    """Return the queryable relations: all event tables, the entity views and ``provenance``.

    Event tables are named ``alias__event`` and have ABI column names and ``_dec`` companion columns. Token tables are
    included only if the ledger has a ``token_transfers`` table.
    """
    views = {
        **ENTITY_VIEWS,
        "cross_chain_intents": cross_chain_intents,
        "provenance": provenance,
    }
    tables = manifest.tables
    if "token_transfers" in ledger:
        views, tables = (
            views | {"token_balances": token_balances},
            {TOKEN_TRANSFER.name: TOKEN_TRANSFER} | tables,
        )
    views |= {
        name: partial(ledger_to_typed, table=table) for name, table in tables.items()
    }
    return {name: partial(view, ledger) for name, view in views.items()}


def register(
    spark: SparkSession, builders: Relations, user_views_dir: str | None = None
) -> list[str]:
    """Create a temporary view per relation, then per SQL file in ``user_views_dir``. Return the user view names."""
    run_concurrently(
        spark,
        [
            lambda name=name: builders[name]().createOrReplaceTempView(name)
            for name in builders
        ],
    )
    return register_user_views(spark, user_views_dir) if user_views_dir else []


def register_views(
    ledger: Ledger, manifest: Manifest, user_views_dir: str | None = None
) -> list[str]:
    """Register a ledger's relations and any user views as temporary views. Return the user view names."""
    return register(
        ledger.chain_heads.sparkSession, relations(ledger, manifest), user_views_dir
    )


def register_user_views(spark: SparkSession, folder: str) -> list[str]:
    """Create a temporary view from each ``.sql`` file and return the view names.

    Files are processed in name order, so a view can reference earlier ones. Each contains either ``CREATE VIEW name AS``
    followed by a query, or a bare query named after its file: ``20-big_fills.sql`` defines ``big_fills``.
    """
    view_names = []
    for file_name in files.list_folder(spark, folder):
        if not file_name.endswith(".sql"):
            continue
        sql_text = files.read_text(spark, f"{folder}/{file_name}")
        if header_match := _CREATE_VIEW_PATTERN.match(sql_text):
            view_name = header_match[1]
            sql_text = sql_text[header_match.end() :]
        elif file_match := _VIEW_FILE_PATTERN.fullmatch(file_name):
            view_name = file_match[1]
        else:
            raise ValueError(f"{file_name} is not a name for a view.")
        run_read_only_query(spark, sql_text).createOrReplaceTempView(view_name)
        view_names.append(view_name)
    return view_names


def run_read_only_query(
    spark: SparkSession, statement: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query, ``DESCRIBE``, ``SHOW`` or ``EXPLAIN`` of a query, with optional ``:name`` parameters.

    Raises ``RejectedStatementError`` for any other statement.

    As in standard SQL, ``"intentId"`` is an identifier; by default Spark would parse it as a string literal.

    Queries are always wrapped in a subquery, where Spark's grammar disallows INSERT, DDL, SET and scripts. This guards
    against writes but is not a sandbox: a query can read any path and call any function available to the session.
    """
    sql_text = re.sub(r";(?:\s|--[^\n'\"]*)*\Z", "", statement)
    metadata_sql, explain, query = (
        match.groups()
        if (match := _INSPECTION_PATTERN.fullmatch(sql_text))
        else (None, "", sql_text)
    )
    read_only_sql = (
        metadata_sql
        or f"{explain} SELECT * FROM (WITH _answer AS ({query}\n) TABLE _answer)"
    )
    try:
        with settings(spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
            return spark.sql(read_only_sql, args=dict(args or {}))
    except ParseException as error:
        raise RejectedStatementError(
            f"Only a single query can be run. {error.getMessage()}"
        ) from error


def run_query_at_tip(
    ledger: Ledger,
    manifest: Manifest,
    statement: str,
    args: Mapping[str, object] | None = None,
    user_views_dir: str | None = None,
) -> QueryResult:
    """Run a read-only statement as of each chain's tip, so that all referenced tables share the same block cutoffs."""
    register_views(ledger.as_of("tip"), manifest, user_views_dir)
    return QueryResult(
        run_read_only_query(ledger.chain_heads.sparkSession, statement, args),
        provenance(ledger),
    )


def provenance(ledger: Ledger) -> DataFrame:
    """Return the latest block included in query results and the latest finalized block for each chain."""
    return ledger.chain_heads.selectExpr(
        "chain_id", "tip AS as_of", "finalized AS sealed_through"
    )
