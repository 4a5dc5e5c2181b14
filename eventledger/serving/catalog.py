"""Data catalog of the tables and views exposed to SQL: row counts, types, caveats and descriptions.

All metadata is regenerated on each run, except user-defined descriptions, which are read from a TOML file:

    [vaults]
    description = "What we show on the dashboard."

    [vaults.columns]
    label = "Chosen by the owner; not unique."

These functions operate on the tables and views registered by ``sql_access``.
"""

import tomllib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.session import run_concurrently
from eventledger.sources import files
from eventledger.sources.ledger import create_literal_df
from eventledger.sources.manifest import Manifest, Param
from eventledger.sources.table_set import TableSet
from eventledger.views.catalog import COLUMN_DESCRIPTIONS, VIEW_DESCRIPTIONS

CATALOG = "catalog"

# Descriptions keyed by (relation, column). An empty column name refers to the relation itself.
Descriptions = Mapping[tuple[str, str], str]

_SCHEMA = """
    relation_name string, column_name string, kind string, row_count bigint, data_type string, abi_type string,
    caveat string, user_description string, description string"""


def read_descriptions(spark: SparkSession, path: str | None) -> Descriptions:
    """Read user-defined descriptions from a TOML file. Return an empty mapping if no path is given."""
    sections = tomllib.loads(files.read_text(spark, path)) if path else {}
    by_relation = {
        name: {"": section.get("description"), **section.get("columns", {})}
        for name, section in sections.items()
    }
    return {
        (name, column): text
        for name, by_column in by_relation.items()
        for column, text in by_column.items()
        if text
    }


def publish_catalog(
    spark: SparkSession,
    manifest: Manifest,
    views: Sequence[str],
    user_descriptions: Descriptions,
    output_dir: str,
) -> DataFrame:
    """Write and return the catalog, with one row per event table or view in ``views`` and one per column."""
    names = [*manifest.tables, *views]
    counts = run_concurrently(spark, [spark.table(name).count for name in names])
    entries = [
        entry | {"row_count": count}
        for name, count in zip(names, counts)
        for entry in _entries(spark, manifest, name, user_descriptions)
    ]
    with TableSet(spark, output_dir).draft() as draft:
        return draft.replace(CATALOG, create_literal_df(spark, entries, _SCHEMA))


def register_descriptions(
    spark: SparkSession,
    manifest: Manifest,
    views: Sequence[str],
    user_descriptions: Descriptions,
) -> None:
    """Add column comments for ``DESCRIBE`` and register a ``catalog`` view listing all descriptions."""

    def add_column_comments(name: str) -> list[dict]:
        relation_entry, *column_entries = _entries(
            spark, manifest, name, user_descriptions
        )
        comments = {
            entry["column_name"]: entry["description"] for entry in column_entries
        }
        columns = [
            F.col(quoted(column)).alias(column, metadata={"comment": text})
            for column, text in comments.items()
        ]
        spark.table(name).select(columns).createOrReplaceTempView(name)
        return [relation_entry, *column_entries]

    entries_by_relation = run_concurrently(
        spark,
        [partial(add_column_comments, name) for name in (*manifest.tables, *views)],
    )
    catalog_df = create_literal_df(
        spark, [entry for entries in entries_by_relation for entry in entries], _SCHEMA
    )
    catalog_df.drop("row_count").createOrReplaceTempView(CATALOG)


def _entries(
    spark: SparkSession, manifest: Manifest, name: str, user_descriptions: Descriptions
) -> list[dict]:
    """Return the catalog entry for a relation, followed by one entry per column."""
    table = manifest.tables.get(name)
    params = {param.name: param for param in table.event.params} if table else {}

    def build_entry(
        column: str, default_description: str, data_type: str | None = None
    ) -> dict:
        user_description = user_descriptions.get((name, column))
        param = params.get(column)
        return {
            "relation_name": name,
            "column_name": column,
            "kind": "table" if table else "view",
            "data_type": data_type,
            "abi_type": param and param.type,
            "caveat": param and _get_type_caveat(param),
            "user_description": user_description,
            "description": user_description or default_description,
        }

    if table:
        schema, summary = table.schema, table.description
        comments = {field.name: field.metadata["comment"] for field in schema}
    else:
        schema, summary = spark.table(name).schema, VIEW_DESCRIPTIONS.get(
            name, "A view of your own."
        )
        comments = {
            column: COLUMN_DESCRIPTIONS.get(column, f"The {column.replace('_', ' ')}.")
            for column in schema.names
        }
    column_entries = [
        build_entry(field.name, comments[field.name], field.dataType.simpleString())
        for field in schema
    ]
    return [build_entry("", summary), *column_entries]


def _get_type_caveat(param: Param) -> str | None:
    """Return ``big_int`` (sum its ``_dec`` column instead) or ``text_bool`` for integers or booleans stored as text."""
    return "big_int" if param.is_wide else "text_bool" if param.type == "bool" else None
