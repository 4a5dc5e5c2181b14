"""Tests comparing column expressions with Python integer arithmetic and manually computed values."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from eventledger.functions import calendar, events, fees, wide, words
from eventledger.functions.amounts import magnitude_bucket, negate_exact, parse_amount
from eventledger.session import settings
from tests.support import table


def evaluate(spark, expression, inputs, data_type: str = "string") -> list:
    """Evaluate the expression for each input value, provided as column ``x``."""
    input_df = table(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in input_df.select(expression).collect()]


def test_uint256_text_is_exact_at_every_bit_width(spark):
    rng = random.Random(1)
    values = [
        0,
        2**256 - 1,
        *(rng.getrandbits(bits) for bits in range(1, 257) for _ in range(4)),
    ]
    values += [
        base**power + offset
        for base, power_limit in ((2, 256), (10, 78))
        for power in range(power_limit)
        for offset in (-1, 0)
    ]
    encoded = [value.to_bytes(32, "big") for value in values]
    assert evaluate(spark, words.uint256_text("x"), [*encoded, None], "binary") == [
        *map(str, values),
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_accepts_only_ascii_digits_within_decimal_38_range(spark, ansi):
    valid_cases = {
        "0": 0,
        "007": 7,
        "0" * 60 + "1": 1,
        str(2**64): 2**64,
        "9" * 18: 10**18 - 1,
        "9" * 38: 10**38 - 1,
    }
    invalid_inputs = [None, "", str(10**38), str(2**256 - 1)]
    invalid_inputs += [
        "-1",
        "-0",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "0x1",
        "1L",
        "٣",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_amount("x"), [*valid_cases, *invalid_inputs]) == [
            *valid_cases.values(),
            *[None] * len(invalid_inputs),
        ]


def test_negation_preserves_38_digit_precision(spark):
    assert evaluate(spark, negate_exact(parse_amount("x")), [str(10**37 + 1)]) == [
        -(10**37 + 1)
    ]


def test_magnitude_bucket_is_non_decreasing(spark):
    amounts = sorted(
        {10**power + offset for power in range(38) for offset in (-1, 0, 1)}
    )
    buckets = evaluate(
        spark, magnitude_bucket("CAST(x AS decimal(38,0))", 1000), map(str, amounts)
    )
    assert buckets == sorted(buckets)


def test_extracts_limbs_least_significant_first(spark):
    limb_index = F.expr("explode(array(0, 1, 2)) AS place")
    exploded_df = table(
        spark, [("12" + "0" * 17 + "3" + "9" * 18,)], "x string"
    ).select("x", limb_index)
    assert [
        row[0] for row in exploded_df.select(wide.extract_limb("x", "place")).collect()
    ] == [10**18 - 1, 3, 12]


def test_converts_signed_limb_sums_to_exact_text(spark):
    rng = random.Random(2)
    cases = [
        [0],
        [-5],
        [0, 0],
        [10**18, -1],
        [-1, 1],
        [1, -1],
        [0, 0, -1],
        [-(10**18), 1, 0],
    ]
    cases += [
        [rng.randrange(-(10**36), 10**36) for _ in range(rng.randrange(1, 7))]
        for _ in range(200)
    ]
    inputs = [[str(limb) for limb in case] for case in cases]
    actual = evaluate(
        spark,
        wide.limb_sums_to_text("CAST(x AS array<decimal(38,0)>)"),
        inputs,
        "array<string>",
    )
    assert actual == [
        str(sum(limb * 10 ** (18 * limb_index) for limb_index, limb in enumerate(case)))
        for case in cases
    ]


def test_non_numeric_tuple_elements_parse_as_null(spark):
    inputs = [
        '["1","20"]',
        '["1","x",null,"-1","2.5","99999999999999999999"]',
        "[]",
        "{}",
        '["1"',
        None,
    ]
    assert evaluate(spark, fees.parse_numeric_tuple("x"), inputs) == [
        [1, 20],
        [1, *[None] * 5],
        [],
        None,
        None,
        None,
    ]


def test_utilisation_rounds_half_to_even_and_is_not_clamped(spark):
    cases = {
        (31, 1): 312,
        (29, 3): 938,
        (1, 2): 6667,
        (-50, 100): 20_000,
        (150, -50): -5000,
        (0, 0): 0,
        (-9, 5): 0,
    }
    cases |= {(None, 5): 0, (3 * 10**36, 10**36): 2500}
    balances = [
        [None if amount is None else str(amount) for amount in pair] for pair in cases
    ]
    ratios_df = table(spark, [(pair,) for pair in balances], "x array<string>").select(
        fees.utilisation_ratio(
            "CAST(x[0] AS decimal(38,0))", "CAST(x[1] AS decimal(38,0))"
        ).alias("ratio")
    )
    assert [
        row[0] for row in ratios_df.select(fees.utilisation_bps("ratio")).collect()
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("thresholds", "fee_by_ratio"),
    [
        (
            (3000, 6000, 9000),
            {None: 10, 2999.6: 10, 3000.0: 20, 6000.0: 40, 20_000.0: 80},
        ),
        ((9000, 6000, 3000), {2999.0: 10, 3000.0: 80, 9500.0: 80}),
        ((3000, None, None), {9500.0: 20}),
        ((0, 0, 0), {None: 10, -1.0: 10, 0.0: 80}),
    ],
)
def test_selects_fee_tier_by_utilisation_threshold(spark, thresholds, fee_by_ratio):
    schema = ", ".join(
        ["ratio double", *(f"{name} long" for name in fees.POLICY_COLUMNS)]
    )
    states_df = table(
        spark, [(ratio, 10, 20, 40, 80, *thresholds) for ratio in fee_by_ratio], schema
    )
    fees_df = states_df.withColumn("tier", fees.fee_tier("ratio")).select(
        fees.tier_fee_bps("tier")
    )
    assert [row[0] for row in fees_df.collect()] == list(fee_by_ratio.values())


def test_entity_ids_round_trip_and_invalid_ids_parse_as_null(spark):
    id_row = (
        table(spark, [(42, 7)], "block_number long, log_index long")
        .select(events.entity_id())
        .first()
    )
    assert id_row == ("000000000042-000007",)
    parsed = F.array(*events.parse_entity_id("x").values())
    inputs = [*id_row, "42-7", "000000000042-000007\n", "00000000004٢-000007", "", None]
    assert evaluate(spark, parsed, inputs) == [[42, 7], *[[None, None]] * 5]


def test_utc_day_and_week_ignore_session_time_zone(spark):
    monday = datetime.date(2025, 3, 3)
    midnight = int(datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC).timestamp())
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        actual = evaluate(
            spark,
            F.array(calendar.utc_day("x"), calendar.utc_week("x")),
            [midnight - 1, midnight],
            "long",
        )
    assert actual == [
        [datetime.date(2025, 3, 2), datetime.date(2025, 2, 24)],
        [monday, monday],
    ]
