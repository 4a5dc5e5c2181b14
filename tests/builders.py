"""Builders for small test datasets. All addresses, hashes and amounts are synthetic."""

import datetime
import hashlib
import json
from collections import defaultdict
from dataclasses import asdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventledger.functions.events import ZERO_ADDRESS
from eventledger.sources.ledger import Ledger, create_literal_df
from eventledger.sources.manifest import Binding, Event, Manifest, Param
from eventledger.sources.manifest_files import compute_event_topic
from eventledger.sources.schemas import SCHEMAS


def address(number: int) -> str:
    return f"0x{number:040x}"


def hash32(*parts: object) -> str:
    return "0x" + hashlib.sha256(repr(parts).encode()).hexdigest()


def policy(*numbers: object) -> str:
    return json.dumps([str(number) for number in numbers], separators=(",", ":"))


def utc_datetime(epoch_seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_seconds, datetime.UTC)


ROUTER, FACTORY, RECEIVER, RECEIVER_2, TOKEN = map(
    address, (0xA1, 0xA2, 0xA3, 0xA4, 0xA5)
)
DEFAULT_FEE_POLICY = (10, 20, 40, 80, 3000, 6000, 9000)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[table])


def write_table(table: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


class Events:
    """Builder for decoded event tables.

    ``position`` is (block number, log index). The chain ID defaults to 1 and the timestamp to 10 * block number.
    """

    def __init__(self):
        self.tables = defaultdict(list)

    def ledger(self, spark: SparkSession) -> Ledger:
        return Ledger(lambda name: make_dataframe(spark, name, self.tables[name]))

    def head(
        self, chain_id: int = 1, tip: int = 10**6, finalized: int = 10**6, **overrides
    ) -> "Events":
        row = {
            "chain_id": chain_id,
            "chain_name": f"chain {chain_id}",
            "tip": tip,
            "finalized": finalized,
        }
        self.tables["chain_heads"].append(
            {**row, "tip_timestamp": 10 * tip, **overrides}
        )
        return self

    def create(self, position: tuple, vault: str, **overrides) -> "Events":
        caps = {
            "reserve_floor_bps": 500,
            "max_fill_bps": 2000,
            "max_exposure_bps": 8000,
        }
        fields = {
            "vault": vault,
            "owner": address(1),
            "label": "a vault",
            "policy": policy(*DEFAULT_FEE_POLICY),
            **caps,
        }
        return self._add("vault_created", position, FACTORY, fields | overrides)

    def intent(
        self, position: tuple, intent_id: str, amount: object = 100, **overrides
    ) -> "Events":
        fields = {
            "intent_id": intent_id,
            "sender": address(2),
            "recipient": address(3),
            "intent_version": 2,
            "input_token": TOKEN,
            "amount": str(amount),
            "source_chain_id": overrides.get("chain_id", 1),
            "destination_chain_id": 1,
            "max_fee_bps": 100,
            "deadline": Decimal(10 * position[0] + 3600),
            "nonce": str(2**255),
            "token_out": ZERO_ADDRESS,
            "target_min_out": "0",
            "settlement_ref": hash32(intent_id),
        }
        return self._add("intent_created", position, ROUTER, fields | overrides)

    def vault(self, position: tuple, vault: str, event_name: str, **params) -> "Events":
        return self._add(
            "vault_events", position, vault, {"event_name": event_name, **params}
        )

    def fill(
        self,
        position: tuple,
        vault: str,
        intent_id: str | None,
        output: int = 99,
        fee: int = 1,
        **overrides,
    ) -> "Events":
        amounts = {
            "input_amount": str(output + fee),
            "output_amount": str(output),
            "fee_amount": str(fee),
        }
        fields = {
            "intent_id": intent_id,
            "recipient": address(3),
            "signer": address(4),
            "fee_bps": 10,
            **amounts,
        }
        return self.vault(position, vault, "FastFilled", **(fields | overrides))

    def receiver(
        self,
        position: tuple,
        event_name: str,
        intent_id: str,
        amount: object = 100,
        second=False,
        **overrides,
    ) -> "Events":
        emitter, alias = (
            (RECEIVER_2, "settlement_receiver_2")
            if second
            else (RECEIVER, "settlement_receiver")
        )
        fields = {
            "contract_alias": alias,
            "event_name": event_name,
            "intent_id": intent_id,
            "amount": str(amount),
        }
        return self._add("receiver_events", position, emitter, fields | overrides)

    def control(
        self, position: tuple, event_name: str, params: dict | str, **overrides
    ) -> "Events":
        params_json = params if isinstance(params, str) else json.dumps(params)
        fields = {
            "contract_alias": "intent_router",
            "event_name": event_name,
            "params": params_json,
        }
        return self._add("control_events", position, ROUTER, fields | overrides)

    def transfer(
        self,
        position: tuple,
        sender: str,
        receiver: str,
        amount: object = 1,
        **overrides,
    ) -> "Events":
        fields = {"from_address": sender, "to_address": receiver, "amount": str(amount)}
        return self._add("token_transfers", position, TOKEN, fields | overrides)

    def request(
        self, request_id: int, route: str, arg: str | None, chain_id: int | None = 1
    ) -> "Events":
        row = {
            "request_id": request_id,
            "chain_id": chain_id,
            "route": route,
            "arg": arg,
        }
        self.tables["lookups"].append({**row, "requested_at": utc_datetime(0)})
        return self

    def _add(self, table: str, position: tuple, emitter: str, fields: dict) -> "Events":
        (block_number, log_index), chain_id = position, fields.get("chain_id", 1)
        block_timestamp = fields.get("block_timestamp", 10 * block_number)
        envelope = {
            "chain_id": chain_id,
            "block_number": block_number,
            "log_index": log_index,
            "block_hash": hash32(chain_id, block_number),
            "block_timestamp": block_timestamp,
            "tx_hash": hash32(table, chain_id, *position),
            "address": emitter,
            "indexed_at": utc_datetime(block_timestamp + 5),
        }
        self.tables[table].append(envelope | fields)
        return self


_POLICY = "(uint16,uint16,uint16,uint16,uint16,uint16,uint16)"
# Event parameters per ABI, declared as "type name" pairs; an asterisk marks an indexed parameter.
_ABIS = {
    "intent_router": {
        "IntentCreated": """bytes32* intentId; address* sender; address* recipient; uint8 intentVersion;
            address inputToken; uint256 amount; uint256 sourceChainId; uint256 destinationChainId; uint16 maxFeeBps;
            uint64 deadline; uint256 nonce; address tokenOut; uint256 targetMinOut; bytes32 settlementRef""",
        "InFlightReleased": "bytes32* intentId; uint256 amount",
        "LimitsConfigured": "uint256 maxIntentAmount; uint256 maxInFlightValue",
        "DestinationConfigured": "uint256* chainId; address receiver",
        "PausedSet": "bool paused",
    },
    "vault_factory": {
        "VaultCreated": f"""address* vault; address* owner; string label; {_POLICY} policy; uint16 reserveFloorBps;
            uint16 maxFillBps; uint16 maxExposureBps""",
    },
    "settlement_receiver": {
        "LpReimbursed": "bytes32* intentId; address* vault; uint256 amount",
        "HeldForVault": "bytes32* intentId; address* vault; uint256 amount",
        "RecipientPaidByFallback": "bytes32* intentId; address* recipient; uint256 amount",
        "SettledWithProof": "bytes32* intentId; uint8 outcome; uint256 amount; bytes32 cctpNonce",
    },
    "liquidity_vault": {
        "Deposit": "address* caller; address* receiver; uint256 assets; uint256 shares",
        "FastFilled": """bytes32* intentId; address* recipient; address* signer; uint256 inputAmount;
            uint256 outputAmount; uint256 feeAmount; uint16 feeBps""",
        "FeePolicyConfigured": f"{_POLICY} policy",
        "PausedSet": "bool paused",
        "Approval": "address* owner; address* spender; uint256 value",
    },
}


def abi_event(abi_name: str, name: str, declaration: str, listed: bool = True) -> Event:
    pairs = [part.split() for part in declaration.split(";") if part.strip()]
    params = tuple(
        Param(param_name, abi_type.rstrip("*"), abi_type.endswith("*"))
        for abi_type, param_name in pairs
    )
    return Event(abi_name, name, compute_event_topic(name, params), params, listed)


MANIFEST = Manifest(
    bindings=tuple(
        binding
        for chain_id in (1, 2, 9)
        for binding in (
            Binding(chain_id, "intent_router", ROUTER, 10, "intent_router"),
            Binding(chain_id, "vault_factory", FACTORY, 10, "vault_factory"),
            Binding(
                chain_id, "settlement_receiver", RECEIVER, 10, "settlement_receiver"
            ),
            Binding(
                chain_id, "settlement_receiver_2", RECEIVER_2, 50, "settlement_receiver"
            ),
        )
    ),
    events=tuple(
        abi_event(abi_name, name, declaration, listed=name != "Approval")
        for abi_name, events in _ABIS.items()
        for name, declaration in events.items()
    ),
)
EVENTS = {event.name: event for event in MANIFEST.events}


def manifest_tables(manifest: Manifest) -> dict[str, list[dict]]:
    events = [
        {
            "abi_name": event.abi_name,
            "event_name": event.name,
            "topic0": event.topic0,
            "listed": event.listed,
            "inputs": [
                {"param_name": p.name, "param_type": p.type, "is_indexed": p.indexed}
                for p in event.params
            ],
        }
        for event in manifest.events
    ]
    return {
        "contract_bindings": [asdict(binding) for binding in manifest.bindings],
        "abi_events": events,
    }


def word(value: int | str) -> str:
    return f"{int(value, 16) if isinstance(value, str) else value:064x}"


def encode(event: Event, values: list) -> dict:
    """ABI-encode an event's topics and data. Addresses and hashes are hex strings; string values may be bytes."""
    topics, head, tail = [event.topic0], [], ""
    head_bytes = 32 * sum(
        len(value) if isinstance(value, tuple) else 1 for value in values
    )
    head_bytes -= 32 * sum(param.indexed for param in event.params)
    for param, value in zip(event.params, values, strict=True):
        if param.indexed:
            topics.append("0x" + word(value))
        elif param.type == "string":
            raw_bytes = value if isinstance(value, bytes) else value.encode()
            head.append(word(head_bytes + len(tail) // 2))
            tail += (
                word(len(raw_bytes)) + (raw_bytes + bytes(-len(raw_bytes) % 32)).hex()
            )
        else:
            head += map(word, value if isinstance(value, tuple) else [value])
    return {"topics": topics, "data_hex": "0x" + "".join(head) + tail}


class Logs:
    """Builder for raw logs and block headers. At each block height, the highest-numbered fork is canonical."""

    def __init__(self):
        self.logs, self._headers = [], {}

    @property
    def headers(self) -> list[dict]:
        return list(self._headers.values())

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return make_dataframe(spark, "raw_logs", self.logs), make_dataframe(
            spark, "block_headers", self.headers
        )

    def block(self, number: int, chain_id: int = 1, fork: int = 0) -> dict:
        block_key = {
            "chain_id": chain_id,
            "block_number": number,
            "block_hash": hash32(chain_id, number, fork),
        }
        self._headers[chain_id, number, fork] = {
            **block_key,
            "block_timestamp": 10 * number,
            "fetched_at": utc_datetime(fork),
        }
        return block_key

    def emit(
        self,
        position: tuple,
        emitter: str,
        event: Event | str,
        values: list,
        chain_id=1,
        fork=0,
        **overrides,
    ) -> dict:
        payload = encode(EVENTS[event] if isinstance(event, str) else event, values)
        envelope = {
            **self.block(position[0], chain_id, fork),
            "log_index": position[1],
            "tx_hash": hash32(chain_id, *position),
        }
        self.logs.append({**envelope, "address": emitter, **payload, **overrides})
        return self.logs[-1]

    def create(
        self,
        position: tuple,
        vault: str,
        label: str | bytes = "a vault",
        emitter: str = FACTORY,
        **overrides,
    ) -> dict:
        return self.emit(
            position,
            emitter,
            "VaultCreated",
            [vault, address(1), label, DEFAULT_FEE_POLICY, 500, 2000, 8000],
            **overrides,
        )

    def deposit(
        self, position: tuple, vault: str, assets: int = 100, **overrides
    ) -> dict:
        return self.emit(
            position,
            vault,
            "Deposit",
            [address(1), address(1), assets, assets],
            **overrides,
        )

    def intent(self, position: tuple, intent_id: str, **overrides) -> dict:
        values = [
            intent_id,
            address(2),
            address(3),
            2,
            TOKEN,
            100,
            1,
            1,
            100,
            10**9,
            7,
            ZERO_ADDRESS,
            0,
            intent_id,
        ]
        return self.emit(position, ROUTER, "IntentCreated", values, **overrides)

    def fill(
        self, position: tuple, vault: str, intent_id: str, output: int = 40, **overrides
    ) -> dict:
        return self.emit(
            position,
            vault,
            "FastFilled",
            [intent_id, address(3), address(4), output + 1, output, 1, 10],
            **overrides,
        )
