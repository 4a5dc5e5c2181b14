"""Detect intents the router should have rejected, which indicate missing or incorrectly decoded events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.analytics.control import setting_changes
from eventledger.functions.amounts import parse_amount
from eventledger.functions.events import ZERO_ADDRESS, position
from eventledger.operators.joins import lookup_join, union_all
from eventledger.operators.running import running
from eventledger.sources.ledger import Ledger
from eventledger.views.intents import is_trade

_OUTPUT_COLUMNS = ("intent_id", "rule", "chain_id", "block_number")


def intent_admission_audit(ledger: Ledger) -> DataFrame:
    """Return one row per intent and violated ``rule``, with the router's ``setting_value`` in effect at the time."""
    intents = ledger.intent_created.withColumn("position", position())
    return union_all(
        [_find_setting_violations(ledger, intents), _find_reused_nonces(intents)]
    )


def _find_setting_violations(ledger: Ledger, intents: DataFrame) -> DataFrame:
    """Find intents that violate router settings, using an as-of lookup against each setting's change history."""
    value = F.col("setting_value")
    rules = {
        "paused": F.when(value == "true", "router_paused"),
        "trade_intents_allowed": F.when(
            is_trade() & (value == "false"), "trades_disabled"
        ),
        "max_intent_amount": F.when(
            parse_amount("amount") > parse_amount("setting_value"), "amount_above_cap"
        ),
        "destination": F.when(
            value.isNull() | (value == ZERO_ADDRESS), "destination_not_allowed"
        ),
    }
    key = ("chain_id", "setting", "subject")
    changes = (
        setting_changes(ledger)
        .filter("contract_alias = 'intent_router'")
        .filter(F.col("setting").isin(*rules))
    )
    intent_settings = intents.withColumn(
        "setting", F.explode(F.lit(list(rules)))
    ).withColumns(
        {
            "subject": F.expr(
                "if(setting = 'destination', string(destination_chain_id), '')"
            ),
            "is_change": F.lit(False),
        }
    )
    timeline = union_all(
        [
            intent_settings,
            changes.selectExpr(*key, "position", "setting_value", "true AS is_change"),
        ]
    )
    forward_filled = running(
        timeline,
        key,
        order=["position", "is_change"],
        latest={"setting_value": "setting_value"},
    )
    rule = F.coalesce(
        *[
            F.when(F.col("setting") == setting, violation)
            for setting, violation in rules.items()
        ]
    )
    return (
        forward_filled.withColumn("rule", rule)
        .filter("NOT is_change AND rule IS NOT NULL")
        .select(*_OUTPUT_COLUMNS, value)
    )


def _find_reused_nonces(intents: DataFrame) -> DataFrame:
    key = ("nonce", "sender", "chain_id")
    duplicates = (
        intents.groupBy(*key)
        .agg(F.min("position").alias("first"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    violations = lookup_join(intents, duplicates, key).filter("position > first")
    return violations.withColumn("rule", F.lit("nonce_reused")).select(*_OUTPUT_COLUMNS)
