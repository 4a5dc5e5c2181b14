"""Tests for manifests and the table schemas derived from them."""

import json
from dataclasses import replace

import pytest

from eventledger.index.typed import TOKEN_TRANSFER
from eventledger.sources import manifest as manifests
from eventledger.sources.keccak import keccak256
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Binding, EventTable, Factory, Manifest
from eventledger.sources.manifest_files import compute_event_topic, read_manifest
from tests.builders import FACTORY, MANIFEST, abi_event


def test_keccak_matches_published_digests():
    assert (
        keccak256(b"").hex()
        == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    )
    assert (
        keccak256(b"abc").hex()
        == "4e03657aea45a94fc7d47ba826c8d667c0d1e6e33a64a036ec44f58fa12d6c45"
    )
    assert (
        compute_event_topic("Transfer", TOKEN_TRANSFER.event.params)
        == TOKEN_TRANSFER.event.topic0
    )


def test_configured_topics_match_event_signature_hashes(spark, data_root):
    manifest = Manifest.of(Ledger.read(spark, str(data_root / "sf0.001")))
    assert len(manifest.tables) == 35
    assert all(
        compute_event_topic(event.name, event.params) == event.topic0
        for event in manifest.events
    )


def test_column_types_are_derived_from_parameter_types():
    declaration = (
        "uint8 a; uint64 b; uint128 c; bool d; (uint16,address) e; string f; string* g"
    )
    param_fields = EventTable("any", abi_event("any", "AllKinds", declaration)).schema[
        8:
    ]
    assert param_fields.simpleString() == (
        "struct<a:bigint,b:decimal(20,0),c:string,c_dec:decimal(38,0),d:string,e:string,f:string,g:string>"
    )
    assert all(field.metadata["comment"] for field in param_fields)


@pytest.mark.parametrize(
    "declaration",
    ["int8 a", "uint7 a", "uint8[] a", "(string,bool) a", "bool address", "bool a-b"],
)
def test_rejects_listed_event_with_unsupported_schema(declaration):
    event = abi_event("intent_router", "Odd", declaration)
    assert replace(MANIFEST, events=(replace(event, listed=False),)).tables == {}
    with pytest.raises(ValueError):
        replace(MANIFEST, events=(event,))


def test_rejects_duplicate_address_binding():
    with pytest.raises(ValueError, match="twice"):
        replace(
            MANIFEST,
            bindings=(
                *MANIFEST.bindings,
                Binding(1, "other", FACTORY, 0, "vault_factory"),
            ),
        )


def test_rejects_manifest_too_large_to_broadcast(spark, data_root, monkeypatch):
    monkeypatch.setattr(manifests, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        Manifest.of(Ledger.read(spark, str(data_root / "sf0.001")))


def test_manifest_round_trips_through_json():
    assert Manifest.from_dict(json.loads(json.dumps(MANIFEST.to_dict()))) == MANIFEST


def test_merges_project_files_into_multi_chain_manifest(tmp_path):
    caps_param = {
        "name": "caps",
        "type": "tuple",
        "components": [{"name": "", "type": "uint16"}] * 2,
    }
    pool_param = {"name": "pool", "type": "address", "indexed": True}
    pool_opened_event = {
        "type": "event",
        "name": "PoolOpened",
        "inputs": [pool_param, caps_param],
    }
    (tmp_path / "maker.json").write_text(
        json.dumps(
            [{"type": "function", "name": "open", "inputs": []}, pool_opened_event]
        )
    )
    (tmp_path / "pool.json").write_text(
        json.dumps([{"type": "event", "name": name, "inputs": []} for name in "AB"])
    )
    shared_config = f"""
        [[contracts]]
        alias = "pool_maker"
        address = "{FACTORY.replace("a", "A")}"
        start_block = 7
        abi = "maker.json"
        [[templates]]
        name = "pool"
        abi = "pool.json"
        events = ["A"]
        [[factories]]
        watch = "pool_maker"
        event = "PoolOpened"
        child_param = "pool"
        template = "pool"
        start = 9
    """
    (tmp_path / "one.toml").write_text(f"chain_id = 1\n{shared_config}")
    (tmp_path / "two.toml").write_text(f"[chain]\nchain_id = 2\n{shared_config}")

    manifest = read_manifest([tmp_path / "one.toml", tmp_path / "two.toml"])
    assert manifest.bindings == tuple(
        Binding(chain_id, "pool_maker", FACTORY, 7, "maker") for chain_id in (1, 2)
    )
    assert manifest.factories[1] == Factory(
        "pool_maker", "PoolOpened", "pool", "pool", chain_id=2, start_block=9
    )
    assert manifest.tables_on(2) == ["pool__a", "pool_maker__pool_opened"]
    assert (
        manifest.events[0].topic0
        == "0x" + keccak256(b"PoolOpened(address,(uint16,uint16))").hex()
    )
