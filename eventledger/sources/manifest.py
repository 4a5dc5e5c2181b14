"""Indexing configuration: contracts, events, factory rules and the table definitions derived from them."""

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eventledger.functions.events import to_snake_case
from eventledger.functions.words import WORD_BYTES
from eventledger.sources.ledger import Ledger

# Bindings and ABI events are configuration that is held in memory and broadcast, so their count is capped.
MAX_ENTRIES = 100_000

_TYPE_BITS = {"address": 160, "bool": 1, "bytes32": 256, "string": 32}

# Leading columns shared by every event table.
COMMON_FIELDS = (
    ("chain_id", LongType(), "The chain."),
    ("block_number", LongType(), "The height of the block."),
    ("block_hash", StringType(), "The hash of the block."),
    ("block_timestamp", LongType(), "The time of the block, in Unix seconds."),
    ("tx_hash", StringType(), "The transaction that emitted the event."),
    ("log_index", LongType(), "The place of the log in its block."),
    ("address", StringType(), "The emitting contract, in lower case."),
    (
        "_seq",
        LongType(),
        "Block number and log index as one number that orders a chain's events.",
    ),
)


@dataclass(frozen=True)
class Param:
    """An event parameter of type address, bool, bytes32, uintN, string, or a tuple such as ``(uint16,uint16)``."""

    name: str
    type: str
    indexed: bool = False

    @property
    def stored_type(self) -> str:
        """The type stored in the log. Indexed strings and tuples are stored only as a hash."""
        return (
            "bytes32"
            if self.indexed and (self.type == "string" or self.type.startswith("("))
            else self.type
        )

    @property
    def is_tuple(self) -> bool:
        """Whether the value spans multiple ABI words and is stored as a JSON array."""
        return self.stored_type.startswith("(")

    @property
    def slots(self) -> list[tuple[str, int]]:
        """The base type and bit width of each of the parameter's ABI words."""
        member_types = (
            self.stored_type[1:-1].split(",") if self.is_tuple else [self.stored_type]
        )
        return [self._slot(member_type.strip()) for member_type in member_types]

    @property
    def is_wide(self) -> bool:
        """Whether this is an integer wider than 64 bits, stored as a string with a decimal companion column."""
        return self._integer_bits > 64

    def fields(self) -> list[StructField]:
        """Return the parameter's schema field, followed by its ``_dec`` companion field if it has one."""
        comment = f"The {self.type} parameter {self.name}"
        if self.is_wide:
            return [
                _build_field(
                    self.name,
                    StringType(),
                    f"{comment}, as exact decimal text. Calculate with {self.name}_dec.",
                ),
                _build_field(
                    f"{self.name}_dec",
                    DecimalType(38, 0),
                    f"{self.name} as a number; null from 10^38 up.",
                ),
            ]
        if self._integer_bits:
            return [
                _build_field(
                    self.name,
                    DecimalType(20, 0) if self._integer_bits == 64 else LongType(),
                    f"{comment}.",
                )
            ]
        if self.is_tuple:
            comment += ", as a JSON array of strings"
        elif self.type == "bool":
            comment += ", as the text true or false"
        return [_build_field(self.name, StringType(), f"{comment}.")]

    @property
    def _integer_bits(self) -> int:
        kind, bits = self.slots[0]
        return bits if kind == "uint" and not self.is_tuple else 0

    def _slot(self, member_type: str) -> tuple[str, int]:
        if (uint_match := re.fullmatch(r"uint(\d+)", member_type)) and int(
            uint_match[1]
        ) in range(8, 257, 8):
            return "uint", int(uint_match[1])
        if member_type not in _TYPE_BITS or (member_type == "string" and self.is_tuple):
            raise ValueError(
                f"Parameter {self.name} has the unsupported type {self.type}."
            )
        return member_type, _TYPE_BITS[member_type]


@dataclass(frozen=True)
class Event:
    """An event declared in an ABI. Only events with ``listed=True`` are indexed."""

    abi_name: str
    name: str
    topic0: str
    params: tuple[Param, ...]
    listed: bool = True

    def layout(self) -> dict:
        """Return the layout of the parameters within a log, conforming to ``functions.words.LAYOUT_SCHEMA``."""
        topic_count = 1 + sum(param.indexed for param in self.params)
        next_word = {True: 1, False: topic_count}
        slots, tuples = [], []
        for param in self.params:
            if param.is_tuple:
                tuples.insert(0, {"first": len(slots) + 1, "size": len(param.slots)})
            for kind, bits in param.slots:
                max_value = (2**bits - 1).to_bytes(WORD_BYTES, "big")
                slots.append(
                    {
                        "kind": kind,
                        "start": next_word[param.indexed] * WORD_BYTES + 1,
                        "ceiling": max_value,
                    }
                )
                next_word[param.indexed] += 1
        return {
            "topic_count": topic_count,
            "word_count": next_word[False],
            "slots": slots,
            "tuples": tuples,
        }


@dataclass(frozen=True)
class Binding:
    """A statically configured contract on one chain, indexed under an alias starting at ``start_block``."""

    chain_id: int
    contract_alias: str
    address: str
    start_block: int
    abi_name: str


@dataclass(frozen=True)
class Factory:
    """A contract discovery rule: the ``child_param`` address of each matching event is indexed with ABI ``template``.

    The template name is also the alias of the child contracts. Without a ``chain_id``, the rule applies to every chain.
    """

    contract_alias: str
    event_name: str
    child_param: str
    template: str
    chain_id: int | None = None
    start_block: int = 0


VAULT_FACTORY = Factory("vault_factory", "VaultCreated", "vault", "liquidity_vault")


@dataclass(frozen=True)
class EventTable:
    """The table definition for a contract alias and event pair."""

    alias: str
    event: Event

    @property
    def name(self) -> str:
        """The table name, ``<alias>__<event>``, with the event name in snake case."""
        return f"{self.alias}__{to_snake_case(self.event.name)}"

    @property
    def description(self) -> str:
        """A description of the table's grain."""
        param_types = ",".join(param.type for param in self.event.params)
        return f"One row per {self.event.name}({param_types}) log of {self.alias}."

    @property
    def schema(self) -> StructType:
        """The table schema: common columns followed by parameters under their ABI names, each with a comment."""
        param_fields = [
            field for param in self.event.params for field in param.fields()
        ]
        return StructType(
            [
                *(_build_field(*field_spec) for field_spec in COMMON_FIELDS),
                *param_fields,
            ]
        )


@dataclass(frozen=True)
class Manifest:
    """Contract bindings, ABI events and factory rules for any number of chains."""

    bindings: tuple[Binding, ...]
    events: tuple[Event, ...]
    factories: tuple[Factory, ...] = (VAULT_FACTORY,)

    def __post_init__(self):
        if max(len(self.bindings), len(self.events)) > MAX_ENTRIES:
            raise ValueError(
                f"A manifest holds at most {MAX_ENTRIES} bindings or events; use a factory rule for more."
            )
        if len(
            {(binding.chain_id, binding.address) for binding in self.bindings}
        ) < len(self.bindings):
            raise ValueError("An address is bound twice on one chain.")
        for table in self.tables.values():
            names = [name.lower() for name in (table.name, *table.schema.names)]
            if len(set(names)) < len(names) or not all(
                re.fullmatch(r"\w+", name, re.ASCII) for name in names
            ):
                raise ValueError(
                    f"{table.name} and its columns need distinct, plain identifiers as names."
                )

    @classmethod
    def from_tables(
        cls,
        contract_bindings: DataFrame,
        abi_events: DataFrame,
        factories: Iterable[Factory] = (VAULT_FACTORY,),
    ) -> "Manifest":
        """Build a manifest from the ``contract_bindings`` and ``abi_events`` configuration tables."""
        events = [
            Event(
                row.abi_name,
                row.event_name,
                row.topic0,
                tuple(Param(*param) for param in row.inputs),
                row.listed,
            )
            for row in abi_events.take(MAX_ENTRIES + 1)
        ]
        return cls(read_bindings(contract_bindings), tuple(events), tuple(factories))

    @classmethod
    def of(cls, ledger: Ledger) -> "Manifest":
        """Build a manifest from a ledger's configuration tables."""
        return cls.from_tables(ledger["contract_bindings"], ledger["abi_events"])

    @classmethod
    def from_dict(cls, data: dict) -> "Manifest":
        """Deserialize a manifest from the output of ``to_dict``."""
        return cls(
            tuple(Binding(**binding) for binding in data["bindings"]),
            tuple(
                Event(**{**e, "params": tuple(Param(**p) for p in e["params"])})
                for e in data["events"]
            ),
            tuple(Factory(**factory) for factory in data["factories"]),
        )

    def to_dict(self) -> dict:
        """Return the manifest as a JSON-serializable dictionary."""
        return asdict(self)

    @cached_property
    def routes(self) -> list[EventTable]:
        """One ``EventTable`` per listed event in each ABI bound to an alias or template."""
        alias_abi_pairs = {
            (binding.contract_alias, binding.abi_name) for binding in self.bindings
        }
        alias_abi_pairs |= {
            (factory.template, factory.template) for factory in self.factories
        }
        return [
            EventTable(alias, event)
            for alias, abi_name in sorted(alias_abi_pairs)
            for event in self.events
            if event.listed and event.abi_name == abi_name
        ]

    @property
    def templates(self) -> list[str]:
        """The aliases of factory-created contracts."""
        return sorted({factory.template for factory in self.factories})

    @property
    def template_routes(self) -> list[EventTable]:
        """The routes for factory-created contracts."""
        return [table for table in self.routes if table.alias in self.templates]

    @cached_property
    def tables(self) -> dict[str, EventTable]:
        """The event tables, keyed by name."""
        tables = {}
        for table in self.routes:
            if tables.setdefault(table.name, table).event.params != table.event.params:
                raise ValueError(
                    f"Two events with different parameters would share the table {table.name}."
                )
        return tables

    def tables_on(self, chain_id: int) -> list[str]:
        """Return the names of the tables that can contain rows for the given chain."""
        alias_abi_pairs = {
            (b.contract_alias, b.abi_name)
            for b in self.bindings
            if b.chain_id == chain_id
        }
        alias_abi_pairs |= {
            (f.template, f.template)
            for f in self.factories
            if f.chain_id in (None, chain_id)
        }
        return sorted(
            {
                table.name
                for table in self.routes
                if (table.alias, table.event.abi_name) in alias_abi_pairs
            }
        )


def read_bindings(contract_bindings: DataFrame) -> tuple[Binding, ...]:
    """Read and validate the bindings in a configuration table, for jobs that do not need ABIs."""
    bindings = tuple(
        Binding(**row.asDict()) for row in contract_bindings.take(MAX_ENTRIES + 1)
    )
    return Manifest(bindings, events=()).bindings


def _build_field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})
