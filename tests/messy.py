"""Generate a small random dataset of the edge cases the tables allow. All data, including corruption, is synthetic.

The data is skewed toward one vault, intent, holder and log. Amounts may be very large or non-numeric, policies and
parameters malformed, unused columns populated and used columns null. Chain 9 has no chain head, chain 3 has no events,
and log positions repeat across tables.
"""

import random
from decimal import Decimal
from pathlib import Path

from eventledger.functions.events import ZERO_ADDRESS
from eventledger.sources.manifest import Param
from tests import builders
from tests.builders import MANIFEST, Events, Logs, address, hash32, utc_datetime, policy

CHAINS = (1, 1, 1, 2, 2, 9)
LAST_BLOCK = 12_000
VAULTS = [address(0xB0 + i) for i in range(10)]
USERS = [address(0xC00 + i) for i in range(150)]
INTENTS = [hash32("intent", i) for i in range(300)]

_VAULT_EVENTS = (
    ["FastFilled"] * 4 + ["Deposit"] * 4 + ["ReimbursementRecorded", "PausedSet"] * 2
)
_VAULT_EVENTS += [
    "Withdraw",
    "FeesAccrued",
    "DeliveredViaSwap",
    "SwapFellBack",
    "VaultInitialized",
]
_VAULT_EVENTS += [
    "FeePolicyConfigured",
    "FillLimitsConfigured",
    "ReserveFloorConfigured",
]
_AMOUNT_COLUMNS = """input_amount output_amount fee_amount amount_out usdc_delivered assets shares amount_received
    exposure_cleared to_protocol to_lps""".split()
_BPS_COLUMNS = ["fee_bps", "max_fill_bps", "max_exposure_bps", "reserve_floor_bps"]
_EDGE_CASE_AMOUNTS = ["0", "007", "0" * 50 + "9", str(10**38), str(2**256 - 1)]
_EDGE_CASE_AMOUNTS += ["", "-5", "+5", " 5", "5\n", "1e3", "2.5", "٣"]
_MALFORMED_POLICIES = [
    "",
    "not json",
    "[]",
    "{}",
    '["1","2"',
    policy(1, 2),
    policy("x", 5, "", 7, "-1", 2000, 10**30),
]
_LABELS = ["", " padded ", 'a "quoted"\nlabel', "çà ✓ 金庫", "long " * 30]


def write_messy_tables(output_dir: Path, seed: int = 7) -> None:
    rng = _RandomDataGenerator(seed)
    events = _generate_events(rng)
    log_tables = _generate_log_tables(rng)
    tables = {
        **events.tables,
        **log_tables,
        **builders.manifest_tables(MANIFEST),
        "lookups": _generate_lookup_requests(rng, events),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        builders.write_table(name, rows, output_dir / f"{name}.parquet")


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, default, alternatives: list, probability: float = 0.08):
        return self.choice(alternatives) if self.random() < probability else default

    def amount(self) -> str:
        return self.sometimes(
            str(self.choice([100, 100, self.randrange(10**4), self.randrange(10**7)])),
            _EDGE_CASE_AMOUNTS,
        )

    def policy(self) -> str:
        values = [self.randrange(60) for _ in range(4)] + [
            self.randrange(10_000) for _ in range(3)
        ]
        return self.sometimes(policy(*values), _MALFORMED_POLICIES, 0.25)

    def places(self, count: int):
        """Yield distinct log positions, many in the same block, each with its chain ID and timestamps."""
        positions = {
            (self.choice(CHAINS), self.randrange(0, LAST_BLOCK, 24), self.randrange(12))
            for _ in range(count)
        }
        for chain_id, block, log_index in sorted(positions):
            block_timestamp = _block_timestamp(block)
            indexing_lag = self.sometimes(
                5, [-5000, 3600, 3600.5, 21_600, 21_600.5, 300_000], 0.3
            )
            timestamps = {
                "block_timestamp": block_timestamp,
                "indexed_at": utc_datetime(block_timestamp + indexing_lag),
            }
            yield (block, log_index), {"chain_id": chain_id, **timestamps}


def _block_timestamp(block: int) -> int:
    return 1_700_000_000 + 150 * block


def _generate_events(rng: _RandomDataGenerator) -> Events:
    events = Events()
    for chain_id in (1, 2, 3):
        events.head(
            chain_id,
            tip=11_000,
            finalized=9000 + chain_id * 24,
            tip_timestamp=_block_timestamp(11_000),
        )

    creations = {
        (metadata["chain_id"], rng.choice(VAULTS[:-2])): (position, metadata)
        for position, metadata in rng.places(40)
    }
    for (_, vault), ((block, _), metadata) in creations.items():
        block = block // 6000 * 24
        vault_config = {
            "owner": rng.choice(USERS[:4]),
            "label": rng.choice(_LABELS),
            "policy": rng.policy(),
        }
        events.create(
            (block, int(vault, 16) ^ 7),
            vault,
            **vault_config,
            **{**metadata, "block_timestamp": _block_timestamp(block)},
        )

    recent_intent_by_block = {}
    for intent_id, (position, metadata) in zip(INTENTS, rng.places(280)):
        recent_intent_by_block[position[0]] = recent_intent_by_block[
            position[0] + 24
        ] = intent_id
        events.intent(
            position,
            intent_id,
            rng.amount(),
            sender=rng.skewed(USERS),
            recipient=rng.sometimes(address(0xD000 + rng.randrange(900)), USERS, 0.2),
            destination_chain_id=rng.choice([*CHAINS, 77]),
            max_fee_bps=rng.choice([5, 30, 100]),
            deadline=Decimal(
                rng.sometimes(
                    metadata["block_timestamp"] + rng.choice([0, 3600, 10**6]),
                    [2**64 - 1],
                )
            ),
            token_out=rng.choice([ZERO_ADDRESS, address(0xE1), address(0xE2)]),
            target_min_out=rng.amount(),
            **metadata,
        )

    for position, metadata in rng.places(1800):
        values = {
            **{name: rng.amount() for name in _AMOUNT_COLUMNS},
            **{
                name: rng.skewed(USERS[:20])
                for name in ("recipient", "signer", "caller", "receiver", "share_owner")
            },
            **{name: rng.randrange(60) for name in _BPS_COLUMNS},
            "intent_id": rng.sometimes(
                rng.skewed(INTENTS),
                [recent_intent_by_block.get(position[0], INTENTS[1])],
                0.4,
            ),
            "token_out": address(0xE0 + rng.randrange(4)),
            "paused": rng.choice(["true", "true", "false", "TRUE"]),
            "policy": rng.policy(),
        }
        values = {name: rng.sometimes(value, [None]) for name, value in values.items()}
        events.vault(
            position,
            rng.skewed(VAULTS),
            rng.choice(_VAULT_EVENTS),
            **values,
            **metadata,
        )

    for position, metadata in rng.places(500):
        name = rng.choice(
            [
                "LpReimbursed",
                "HeldForVault",
                "RecipientPaidByFallback",
                "SettledWithProof",
            ]
        )
        values = {
            "vault": rng.skewed(VAULTS),
            "recipient": rng.choice(USERS),
            "outcome": 1,
            "cctp_nonce": hash32(position),
        }
        values = {
            key: rng.sometimes(value, [None], 0.2) for key, value in values.items()
        }
        events.receiver(
            position,
            name,
            rng.skewed(INTENTS),
            rng.amount(),
            second=rng.random() < 0.5,
            **values,
            **metadata,
        )

    for position, metadata in rng.places(250):
        name, params = rng.choice(
            [
                (
                    "InFlightReleased",
                    {"intentId": rng.choice(INTENTS), "amount": rng.amount()},
                ),
                (
                    "LimitsConfigured",
                    {"maxIntentAmount": rng.amount(), "maxInFlightValue": rng.amount()},
                ),
                (
                    "DestinationConfigured",
                    {"chainId": str(rng.choice(CHAINS)), "receiver": rng.choice(USERS)},
                ),
                ("PausedSet", {"paused": rng.choice(["true", "false"])}),
            ]
        )
        malformed_params = [
            "",
            "{",
            "[]",
            "{}",
            '{"amount":"5","paused":"true"',
            dict(list(params.items())[1:]),
        ]
        events.control(
            position, name, rng.sometimes(params, malformed_params, 0.15), **metadata
        )

    holders = [USERS[1], ZERO_ADDRESS, *USERS[:60]]
    for position, metadata in rng.places(700):
        amount = rng.sometimes(
            rng.amount(),
            [rng.randrange(10**35), rng.randrange(10**95), 10**18, 10**36],
            0.1,
        )
        events.transfer(
            position,
            rng.skewed(holders),
            rng.skewed(holders),
            amount,
            address=address(0xE0 + position[1] % 2),
            **metadata,
        )
    return events


def _generate_log_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    chain = Logs()
    emitters = {
        "intent_router": [builders.ROUTER],
        "vault_factory": [builders.FACTORY],
        "settlement_receiver": [builders.RECEIVER, builders.RECEIVER_2],
        "liquidity_vault": VAULTS,
    }
    for position, metadata in rng.places(1200):
        event = rng.choice(MANIFEST.events)
        emitter = rng.sometimes(
            rng.skewed(emitters[event.abi_name]), [builders.ROUTER, VAULTS[0], USERS[0]]
        )
        values = [_random_param_value(rng, param) for param in event.params]
        log = chain.emit(
            position,
            emitter,
            event,
            values,
            metadata["chain_id"],
            fork=int(rng.random() < 0.1),
        )
        log |= rng.sometimes({}, _generate_corruptions(rng, log), 0.3)
    duplicates = [rng.skewed(chain.logs) for _ in range(600)]
    headers = [header for header in chain.headers if rng.random() < 0.97]
    return {
        "raw_logs": chain.logs + duplicates,
        "block_headers": headers + rng.sample(headers, 50),
    }


def _random_param_value(rng: _RandomDataGenerator, param: Param):
    if param.type == "string":
        return rng.sometimes(
            rng.choice(_LABELS), [b"\xff\xfe", b"\xed\xa0\x80", b"cut \xe2\x82"], 0.15
        )
    if param.name == "vault":
        return rng.choice([*VAULTS[:-1], builders.ROUTER])
    values = [
        rng.sometimes(rng.randrange(min(2**bits, 10**4)), [0, 2**bits - 1], 0.2)
        for _, bits in param.slots
    ]
    return tuple(values) if param.is_tuple else values[0]


def _generate_corruptions(rng: _RandomDataGenerator, log: dict) -> list[dict]:
    topics, data = log["topics"], log["data_hex"]
    offset = rng.randrange(2, len(data))
    return [
        {
            "address": log["address"].upper(),
            "topics": [topic.upper() for topic in topics],
            "data_hex": data.upper(),
        },
        *(
            {"topics": variant}
            for variant in (
                None,
                [],
                [None],
                topics[:-1],
                [*topics, topics[0]],
                [*topics[:-1], None],
            )
        ),
        *(
            {"topics": [*topics[:-1], variant]}
            for variant in (topics[-1][:-1], topics[-1][:-1] + "z", topics[-1] + "00")
        ),
        *(
            {"data_hex": variant}
            for variant in (
                None,
                "",
                "0x",
                data[2:],
                data[:-1],
                data[:-64],
                data + "0" * 64,
                data + "\n",
            )
        ),
        *({"data_hex": data[:offset] + char + data[offset + 1 :]} for char in "1f2gé"),
    ]


def _generate_lookup_requests(rng: _RandomDataGenerator, events: Events) -> list[dict]:
    event_rows = [
        row
        for name, rows in events.tables.items()
        if name != "chain_heads"
        for row in rows
    ]
    args_by_route = {
        "vault": VAULTS,
        "fill": INTENTS,
        "balance": [*USERS[:70], ZERO_ADDRESS],
        "entity": [
            f"{row['block_number']:012d}-{row['log_index']:06d}" for row in event_rows
        ],
    }
    requests = []
    for request_id in range(500):
        route = rng.choice(list(args_by_route))
        valid_arg = rng.skewed(args_by_route[route])
        arg = rng.sometimes(
            valid_arg,
            [
                None,
                "",
                f"  {valid_arg} ",
                valid_arg.upper(),
                valid_arg + "\n",
                valid_arg[1:],
                "9" * 300,
            ],
            0.3,
        )
        chain_id = rng.sometimes(rng.choice(CHAINS), [None, 77])
        requests.append(
            {
                "request_id": request_id,
                "chain_id": chain_id,
                "route": route,
                "arg": arg,
                "requested_at": utc_datetime(0),
            }
        )
    return requests + [rng.skewed(requests) for _ in range(100)]
