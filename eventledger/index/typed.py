"""Conversions between the three event representations.

- *Decoded*: any event, with its parameters as an array of strings.
- *Typed*: one table per alias and event, with ABI column names and derived ``_dec`` columns.
- *Ledger*: six tables of related events with snake-case columns, which the views read.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventledger.functions.amounts import parse_amount
from eventledger.functions.events import parse_json_params, position, to_snake_case
from eventledger.operators.joins import union_all
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import COMMON_FIELDS, Event, EventTable, Param
from eventledger.sources.schemas import EVENT_SCHEMAS, IMPLIED_COLUMNS
from eventledger.views.settlements import OUTCOMES, PROOF_EVENT

# The standard ERC-20 Transfer event, with the hash of its signature.
TOKEN_TRANSFER = EventTable(
    "token",
    Event(
        "token",
        "Transfer",
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
        (
            Param("from", "address", True),
            Param("to", "address", True),
            Param("value", "uint256"),
        ),
    ),
)
_TRANSFER_COLUMNS = {"from": "from_address", "to": "to_address", "value": "amount"}

_STORED_COMMON_COLUMNS = [name for name, _, _ in COMMON_FIELDS if name != "_seq"]


def decoded_to_typed(decoded: DataFrame, table: EventTable) -> DataFrame:
    """Convert decoded events to typed form. All events must belong to ``table``."""
    return _apply_table_schema(
        decoded,
        table,
        [f"param_values[{index}]" for index in range(len(table.event.params))],
    )


def typed_to_decoded(df: DataFrame, tables: Iterable[EventTable]) -> DataFrame:
    """Convert typed rows from multiple tables, identified by ``table_name``, to decoded form."""
    values_sql_by_table = {
        table.name: _array_sql(
            f"string(`{param.name}`)" for param in table.event.params
        )
        for table in tables
    }
    return df.selectExpr(
        "chain_id",
        "block_number",
        "log_index",
        "table_name",
        "block_hash",
        "block_timestamp",
        "tx_hash",
        "address",
        "_seq",
        f"{case_by_table_sql(values_sql_by_table)} AS param_values",
    )


def with_named_params(decoded: DataFrame, tables: Iterable[EventTable]) -> DataFrame:
    """Add ``event_name`` and ``params``, a map of ABI names to string values, to decoded events of multiple tables."""
    events = {table.name: table.event for table in tables}
    names_sql_by_table = {
        table: _array_sql(repr(param.name) for param in event.params)
        for table, event in events.items()
    }
    return decoded.selectExpr(
        "*",
        f"{case_by_table_sql({table: repr(event.name) for table, event in events.items()})} AS event_name",
        f"map_from_arrays({case_by_table_sql(names_sql_by_table)}, param_values) AS params",
    )


def get_ledger_table_name(table: EventTable) -> str:
    """Return the name of the ledger table that holds a typed table's events."""
    for name, implied_columns in IMPLIED_COLUMNS.items():
        if table.alias == implied_columns["contract_alias"] and implied_columns.get(
            "event_name"
        ) in (None, table.event.name):
            return name
    return (
        "receiver_events"
        if table.event.name in (*OUTCOMES, PROOF_EVENT)
        else "control_events"
    )


def ledger_to_typed(ledger: Ledger, table: EventTable) -> DataFrame:
    """Select one table's events from the ledger and convert them to typed form."""
    ledger_table_name = get_ledger_table_name(table)
    df = ledger.labelled(ledger_table_name).filter(
        f"contract_alias = '{table.alias}' AND event_name = '{table.event.name}'"
    )
    return _apply_table_schema(
        _with_parsed_params(df), table, _ledger_values_sql(table, df.columns)
    )


def ledger_to_decoded(ledger: Ledger, tables: Iterable[EventTable]) -> DataFrame:
    """Convert the given tables' ledger events to decoded form, scanning each required ledger table once."""
    table_groups = defaultdict(list)
    for table in tables:
        table_groups[get_ledger_table_name(table)].append(table)

    def to_decoded(df: DataFrame, event_tables: list[EventTable]) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN contract_alias = '{t.alias}' AND event_name = '{t.event.name}' THEN '{t.name}'"
            for t in event_tables
        )
        values_sql_by_table = {
            t.name: _array_sql(
                f"string({value})" for value in _ledger_values_sql(t, df.columns)
            )
            for t in event_tables
        }
        routed_events = _with_parsed_params(df).withColumn(
            "table_name", F.expr(f"CASE {when_clauses} END")
        )
        routed_events = routed_events.filter("table_name IS NOT NULL")
        return routed_events.selectExpr(
            *_STORED_COMMON_COLUMNS,
            "table_name",
            f"{case_by_table_sql(values_sql_by_table)} AS param_values",
        )

    return union_all(
        to_decoded(ledger.labelled(name), event_tables)
        for name, event_tables in table_groups.items()
    )


def typed_to_ledger(
    df: DataFrame, tables: Iterable[EventTable], name: str
) -> DataFrame:
    """Build the ledger table ``name`` from the typed rows of its event tables, identified by ``table_name``.

    Typed tables do not record ingestion time, so ``indexed_at`` is null.
    """
    tables = list(tables)
    params = {param.name: param for table in tables for param in table.event.params}
    json_fields_sql = ", ".join(f"string(`{param}`) AS `{param}`" for param in params)
    column_exprs = {
        **{_ledger_column(param): f"`{param.name}`" for param in params.values()},
        **{column: column for column in _STORED_COMMON_COLUMNS},
        "contract_alias": case_by_table_sql(
            {table.name: repr(table.alias) for table in tables}
        ),
        "event_name": case_by_table_sql(
            {table.name: repr(table.event.name) for table in tables}
        ),
        "params": f"to_json(struct({json_fields_sql}), map('ignoreNullFields', 'true'))",
    }
    return df.selectExpr(
        *[
            f"try_cast({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(EVENT_SCHEMAS[name])
        ]
    )


def decoded_to_ledger(decoded: DataFrame, tables: Iterable[EventTable]) -> Ledger:
    """Build a ledger from decoded events, for jobs that do not store typed tables."""
    tables = list(tables)

    def load_table(name: str) -> DataFrame:
        event_tables = [
            table for table in tables if get_ledger_table_name(table) == name
        ]
        exprs_by_param = defaultdict(dict)
        for table in event_tables:
            for index, param in enumerate(table.event.params):
                exprs_by_param[param.name][table.name] = f"param_values[{index}]"
        df = decoded.filter(
            F.col("table_name").isin([table.name for table in event_tables])
        )
        param_columns = [
            f"{case_by_table_sql(expr_by_table)} AS `{param}`"
            for param, expr_by_table in exprs_by_param.items()
        ]
        return typed_to_ledger(df.selectExpr("*", *param_columns), event_tables, name)

    return Ledger(load_table)


def case_by_table_sql(expressions: dict[str, str]) -> str:
    """Build a SQL CASE that selects an expression by the row's ``table_name``."""
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {expression}" for table, expression in expressions.items()
    )
    return f"CASE table_name {when_clauses} END" if when_clauses else "NULL"


def _array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def _ledger_column(param: Param) -> str:
    return _TRANSFER_COLUMNS.get(param.name) or to_snake_case(param.name)


def _with_parsed_params(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("params", parse_json_params()) if "params" in df.columns else df
    )


def _ledger_values_sql(table: EventTable, columns: list[str]) -> list[str]:
    """Return SQL expressions that read each of a table's parameters from its ledger table."""
    if "params" in columns:
        return [f"params['{param.name}']" for param in table.event.params]
    return [
        name if name in columns else "NULL"
        for name in map(_ledger_column, table.event.params)
    ]


def _apply_table_schema(
    df: DataFrame, table: EventTable, value_exprs: list[str]
) -> DataFrame:
    columns = {"_seq": position()}
    for param, value_expr in zip(table.event.params, value_exprs):
        param_field, *derived_fields = param.fields()
        columns[param_field.name] = F.expr(
            f"try_cast({value_expr} AS {param_field.dataType.simpleString()})"
        )
        columns |= {
            field.name: parse_amount(f"string({value_expr})")
            for field in derived_fields
        }
    return df.withColumns(columns).to(table.schema)
