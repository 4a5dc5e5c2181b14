"""Tests for routing and decoding raw logs. All logs are synthetic, and some are deliberately corrupted."""

import json
import random

from eventledger.index import routing
from eventledger.index.typed import TOKEN_TRANSFER
from eventledger.sources.manifest import Binding, Manifest
from tests.builders import (
    EVENTS,
    MANIFEST,
    RECEIVER_2,
    ROUTER,
    TOKEN,
    Logs,
    abi_event,
    address,
    hash32,
    utc_datetime,
    word,
)
from tests.support import rows

X, Y, Z = map(address, (0xB1, 0xB2, 0xB3))


def classify_chain_logs(spark, chain: Logs, manifest: Manifest = MANIFEST):
    logs_df, headers_df = chain.frames(spark)
    children_df = routing.discover_children(logs_df, headers_df, manifest)
    return routing.classify_logs(
        routing.deduplicate_logs(logs_df), headers_df, manifest, children_df
    )


def get_log_statuses(spark, chain: Logs) -> list[str]:
    """Return the status of each log in emission order."""
    status_by_key = {
        row[:3]: row[3]
        for row in rows(classify_chain_logs(spark, chain), *routing.LOG_KEY, "status")
    }
    return [
        status_by_key[tuple(log[name] for name in routing.LOG_KEY)]
        for log in chain.logs
    ]


def test_decodes_manually_encoded_transfer(spark):
    chain = Logs()
    topics = [
        "0xDDF252AD1BE2C89B69C2B068FC378DAA952BA7F163C4A11628F55A4DF523B3EF",
        "0x000000000000000000000000AbCdEf0123456789aBcDeF0123456789ABCDEF01",
        "0x00000000000000000000000000000000000000000000000000000000000000ff",
    ]
    data_hex = "0x00000000000000000000000000000000000000000000003635C9ADC5DEA00000"
    chain.emit(
        (1, 0), TOKEN.upper(), "PausedSet", [0], topics=topics, data_hex=data_hex
    )
    manifest = Manifest(
        (Binding(1, "token", TOKEN, 0, "token"),), (TOKEN_TRANSFER.event,), ()
    )
    assert rows(
        routing.select_accepted_events(classify_chain_logs(spark, chain, manifest)),
        "table_name",
        "address",
        "param_values",
    ) == [
        (
            "token__transfer",
            TOKEN,
            (
                "0xabcdef0123456789abcdef0123456789abcdef01",
                address(255),
                "1" + "0" * 21,
            ),
        )
    ]


def test_random_values_of_every_type_round_trip(spark):
    declaration = "uint256* a; string b; (uint16,uint256) c; bool d; address* e;"
    declaration += "uint64 f; bytes32 g; string h; (uint8) i"
    events = (abi_event("any", "AllKinds", declaration), abi_event("any", "Bare", ""))
    rng = random.Random(1)
    chain = Logs()
    expected = []
    for block in range(300):
        indexed_uint, tuple_uint = (
            rng.getrandbits(rng.randrange(1, 257)) for _ in "ab"
        )
        first_text, second_text = (
            "".join(rng.choices(' a"\\\n\0é金🙂', k=rng.choice([0, 1, 32, 33, 3000])))
            for _ in "ab"
        )
        uint16 = rng.getrandbits(16)
        flag = block % 2
        account = address(rng.getrandbits(160))
        uint64 = rng.getrandbits(64)
        chain.emit(
            (block, 0),
            X,
            events[0],
            [
                indexed_uint,
                first_text,
                (uint16, tuple_uint),
                flag,
                account,
                uint64,
                hash32(block),
                second_text,
                (255,),
            ],
        )
        tuple_json = json.dumps([str(uint16), str(tuple_uint)], separators=(",", ":"))
        expected_values = (
            str(indexed_uint),
            first_text,
            tuple_json,
            str(bool(flag)).lower(),
            account,
            str(uint64),
            hash32(block),
            second_text,
            '["255"]',
        )
        expected.append((block, expected_values))
    chain.emit((300, 0), X, events[1], [])
    manifest = Manifest((Binding(1, "any", X, 0, "any"),), events, ())
    assert rows(
        classify_chain_logs(spark, chain, manifest), "block_number", "param_values"
    ) == [*expected, (300, ())]


def test_corrupt_logs_are_marked_malformed_without_raising(spark):
    valid_log = Logs().create((20, 0), X, "label")
    topics = valid_log["topics"]
    data = valid_log["data_hex"]

    def replace_word(word_index: int, value: int) -> str:
        return (
            data[: 2 + 64 * word_index]
            + word(value)
            + data[2 + 64 * (word_index + 1) :]
        )

    invalid_topics = [topics[:2], [*topics, topics[1]]]
    invalid_topics += [
        [*topics[:2], last_topic]
        for last_topic in (
            None,
            "0x",
            "00" + word(1),
            "0x" + "g" * 64,
            "0x" + word(2**160),
        )
    ]
    invalid_data = [
        None,
        "",
        "0x",
        data[2:],
        data[:-2],
        data[:-64],
        data[: 2 + 64 * 10],
        data + "z" * 64,
        data + "é" * 32,
    ]
    invalid_data += [replace_word(1, 2**16), replace_word(10, 2**255)]
    invalid_data += [
        replace_word(0, offset)
        for offset in (32 * 12 + 1, 32 * 13, 2**31, 2**32 - 1, 2**32 + 352, 2**256 - 1)
    ]
    invalid_data += [
        replace_word(11, length)
        for length in (33, 2**31, 2**32 - 1, 2**32 + 5, 2**256 - 1)
    ]
    valid_data = [
        data + word(2**256 - 1) * 400,
        data.upper(),
        replace_word(11, 32),
        replace_word(11, 0),
    ]

    chain = Logs()
    corruptions = [{"topics": variant} for variant in invalid_topics] + [
        {"data_hex": variant} for variant in invalid_data
    ]
    for log_index, overrides in enumerate(
        [*corruptions, {"label": b"\xc3"}, {"label": b"\xed\xa0\x80"}]
    ):
        chain.create((20, log_index), X, **overrides)
    chain.emit((21, 0), ROUTER, "PausedSet", [2])
    malformed_count = len(chain.logs)
    for log_index, variant in enumerate(valid_data):
        chain.create((22, log_index), X, data_hex=variant)
    assert get_log_statuses(spark, chain) == ["malformed"] * malformed_count + [
        "accepted"
    ] * len(valid_data)


def test_status_is_first_matching_rejection_reason(spark):
    chain = Logs()
    chain.emit((20, 0), X, "PausedSet", [2], block_number=19)
    chain.emit((21, 0), X, "PausedSet", [2], fork=0)
    chain.emit((21, 0), X, "PausedSet", [2], fork=1)
    chain.emit((49, 0), RECEIVER_2, "PausedSet", [2])
    chain.emit((50, 0), RECEIVER_2, "PausedSet", [2])
    for log_index, topics in enumerate([None, [], [None]]):
        chain.emit((51, log_index), ROUTER, "PausedSet", [1], topics=topics)
    assert get_log_statuses(spark, chain) == [
        "no_header",
        "orphaned",
        "unknown_address",
        "too_early",
        *["unknown_event"] * 4,
    ]


def test_discovers_child_contracts_only_from_accepted_creation_events(spark):
    chain = Logs()
    chain.create((5, 0), Y)
    chain.create((20, 0), Y, emitter=Z)
    chain.create((20, 1), Y, b"\xff")
    chain.create((21, 0), Y, fork=0)
    chain.create((21, 0), Y, chain_id=2)
    chain.create((21, 0), X, fork=1)
    chain.create((40, 0), X)
    assert rows(routing.discover_children(*chain.frames(spark), MANIFEST)) == [
        (1, X, "liquidity_vault", 21),
        (2, Y, "liquidity_vault", 21),
    ]


def test_child_contract_is_indexed_from_start_of_creation_block_and_bindings_take_precedence(
    spark,
):
    chain = Logs()
    chain.deposit((19, 0), X)
    chain.emit((20, 0), X, "PausedSet", [1])
    chain.create((20, 1), X)
    chain.create((20, 2), ROUTER)
    chain.emit((21, 0), ROUTER, "PausedSet", [1])
    chain.deposit((21, 1), ROUTER)
    chain.emit((22, 0), X, EVENTS["Approval"], [Y, Z, 1])
    assert [
        row[2:]
        for row in rows(
            classify_chain_logs(spark, chain),
            "block_number",
            "log_index",
            "status",
            "table_name",
        )
    ] == [
        ("too_early", "liquidity_vault__deposit"),
        ("accepted", "liquidity_vault__paused_set"),
        ("accepted", "vault_factory__vault_created"),
        ("accepted", "vault_factory__vault_created"),
        ("accepted", "intent_router__paused_set"),
        ("unknown_event", None),
        ("unknown_event", None),
    ]


def test_breaks_header_fetch_time_ties_by_greatest_hash_and_deduplicates_logs(spark):
    chain = Logs()
    fork_logs = [
        chain.emit((20, 0), ROUTER, "PausedSet", [1], fork=fork) for fork in (0, 1)
    ]
    for header in chain.headers:
        header["fetched_at"] = utc_datetime(0)
    chain.logs += fork_logs * 2
    assert [
        row[1:]
        for row in rows(
            classify_chain_logs(spark, chain), "block_hash", "status", "copies"
        )
    ] == [
        ("orphaned", 3),
        ("accepted", 3),
    ]
