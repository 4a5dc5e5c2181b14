"""Load a manifest from project files: one TOML file per chain, plus the JSON ABIs that Solidity compilers emit.

    chain_id = 1

    [[contracts]]
    alias = "vault_factory"
    address = "0x..."
    start_block = 100
    abi = "abis/vault_factory.json"

    [[templates]]
    name = "liquidity_vault"
    abi = "abis/liquidity_vault.json"
    events = ["Deposit", "Withdraw"]

    [[factories]]
    watch = "vault_factory"
    event = "VaultCreated"
    child_param = "vault"
    template = "liquidity_vault"

``chain_id`` may also be defined inside a section. A template without ``events`` includes all events in its ABI, and a
factory may specify a ``start`` block. ABI paths are relative to the TOML file.
"""

import json
import tomllib
from collections.abc import Iterable, Iterator
from pathlib import Path

from eventledger.sources.keccak import keccak256
from eventledger.sources.manifest import Binding, Event, Factory, Manifest, Param


def read_manifest(chain_files: Iterable[Path | str]) -> Manifest:
    """Read the per-chain TOML files and merge them into a single manifest."""
    bindings, events, factories = [], [], []
    for file in map(Path, chain_files):
        chain_config = tomllib.loads(file.read_text(encoding="utf-8"))
        chain_id = _get_chain_id(chain_config, file)
        for contract in chain_config.get("contracts", []):
            abi_path = file.parent / contract["abi"]
            address = contract["address"].lower()
            start_block = contract.get("start_block", 0)
            bindings.append(
                Binding(
                    chain_id, contract["alias"], address, start_block, abi_path.stem
                )
            )
            events += read_abi(abi_path, abi_path.stem)
        for template in chain_config.get("templates", []):
            events += read_abi(
                file.parent / template["abi"], template["name"], template.get("events")
            )
        for rule in chain_config.get("factories", []):
            factory_args = (
                rule[key] for key in ("watch", "event", "child_param", "template")
            )
            factories.append(
                Factory(
                    *factory_args, chain_id=chain_id, start_block=rule.get("start", 0)
                )
            )
    unique_events = tuple(dict.fromkeys(events))
    if len({(event.abi_name, event.topic0) for event in unique_events}) < len(
        unique_events
    ):
        raise ValueError("Two ABIs of the same name disagree about an event.")
    return Manifest(tuple(bindings), unique_events, tuple(factories))


def read_abi(
    file: Path, abi_name: str, allowlist: list[str] | None = None
) -> Iterator[Event]:
    """Yield the events in an ABI file, skipping anonymous events because no signature topic identifies them."""
    for entry in json.loads(file.read_text(encoding="utf-8")):
        if entry.get("type") == "event" and not entry.get("anonymous"):
            name = entry["name"]
            params = tuple(
                Param(
                    param["name"],
                    _get_canonical_type(param),
                    param.get("indexed", False),
                )
                for param in entry["inputs"]
            )
            yield Event(
                abi_name,
                name,
                compute_event_topic(name, params),
                params,
                allowlist is None or name in allowlist,
            )


def compute_event_topic(name: str, params: Iterable[Param]) -> str:
    """Compute an event's ``topic0``, the Keccak-256 hash of its signature."""
    signature = f"{name}({','.join(param.type for param in params)})"
    return "0x" + keccak256(signature.encode()).hex()


def _get_canonical_type(param: dict) -> str:
    if "components" not in param:
        return param["type"]
    return f"({','.join(map(_get_canonical_type, param['components']))}){param['type'].removeprefix('tuple')}"


def _get_chain_id(chain_config: dict, file: Path) -> int:
    for section in (chain_config, *chain_config.values()):
        if isinstance(section, dict) and "chain_id" in section:
            return section["chain_id"]
    raise ValueError(f"{file} has no chain_id.")
