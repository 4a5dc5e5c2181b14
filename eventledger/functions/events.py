"""Helpers for event ordering, ids, names and flags."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x" + "0" * 40
LOGS_PER_BLOCK = 1_000_000

_ENTITY_ID_FORMAT = "%012d-%06d"
_ENTITY_ID_PATTERN = r"\A[0-9]{12}-[0-9]{6}\z"
_BEFORE_INNER_CAPITAL = r"(?<!^)(?=[A-Z])"


def position() -> Column:
    """Encode ``(block_number, log_index)`` as a single sort key for the events of a chain.

    A single long lets "latest value" aggregates use Spark's hash aggregation; a struct would force a sort.
    """
    return F.expr(f"block_number * {LOGS_PER_BLOCK} + log_index")


def is_event(*names: str) -> Column:
    """Return whether the row's ``event_name`` is one of ``names``."""
    return F.expr(f"event_name IN ({', '.join(map(repr, names))})")


def event_id() -> Column:
    """Build the id of a fill or settlement as ``<tx_hash>-<log_index>``."""
    return F.expr("concat(tx_hash, '-', string(log_index))")


def entity_id() -> Column:
    """Build the zero-padded ``<block_number>-<log_index>`` id that clients use to look up an event."""
    return F.format_string(_ENTITY_ID_FORMAT, "block_number", "log_index")


def parse_entity_id(column: str) -> dict[str, Column]:
    """Parse an entity id into ``block_number`` and ``log_index``; both are null if the id is malformed."""
    parts = F.split(
        F.when(F.expr(column).rlike(_ENTITY_ID_PATTERN), F.expr(column)), "-"
    )
    return {"block_number": parts[0].cast("long"), "log_index": parts[1].cast("long")}


def parse_bool(column: str) -> Column:
    """Parse a bool parameter: exactly ``true`` is true, any other string is false, and null stays null."""
    return F.expr(f"{column} = 'true'")


def parse_json_params(column: str = "params") -> Column:
    """Parse a JSON object of parameters into a string map, or null if the JSON is malformed."""
    return F.expr(f"from_json({column}, 'map<string,string>')")


def to_snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``FastFilled`` to ``fast_filled`` and ``intentId`` to ``intent_id``."""
    return re.sub(_BEFORE_INNER_CAPITAL, "_", name).lower()


def table_name() -> Column:
    """Build an event's table name as ``<contract_alias>__<event_name>``, with the event name in snake case."""
    snake_event = F.lower(F.regexp_replace("event_name", _BEFORE_INNER_CAPITAL, "_"))
    return F.concat("contract_alias", F.lit("__"), snake_event)
