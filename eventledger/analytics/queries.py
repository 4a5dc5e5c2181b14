"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventledger.analytics import (
    control,
    earnings,
    estimates,
    liquidity,
    networks,
    receivers,
    routes,
    token_supply,
    vault_history,
)
from eventledger.sources.files import new_work_path
from eventledger.sources.ledger import Ledger
from eventledger.sources.table_set import TableSet


def vault_policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vault's fee policy and caps, with its validity interval."""
    return vault_history.vault_policy_history(Ledger.read(spark, data_dir))


def fee_snapshots_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each balance snapshot using the fee policy in effect at the time."""
    return vault_history.fee_snapshots_as_of(Ledger.read(spark, data_dir))


def fill_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill's charged fee with the fee expected from the vault's fee tiers."""
    return vault_history.fill_fee_audit(Ledger.read(spark, data_dir))


def fill_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fills that violated the vault's fill cap, exposure cap or reserve floor in effect at the time."""
    return vault_history.fill_cap_audit(Ledger.read(spark, data_dir))


def vault_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's daily closing balances and utilisation, including days with no activity."""
    return vault_history.vault_daily_balances(Ledger.read(spark, data_dir))


def vault_tier_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's time spent per fee tier and its time-weighted utilisation."""
    return vault_history.vault_tier_time(Ledger.read(spark, data_dir))


def vault_pause_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's pause intervals and the fills made during them."""
    return vault_history.vault_pause_spells(Ledger.read(spark, data_dir))


def open_exposure_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outstanding advances by vault and age bucket."""
    return liquidity.open_exposure_aging(Ledger.read(spark, data_dir))


def lp_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each liquidity provider's share balance per vault."""
    return liquidity.lp_positions(Ledger.read(spark, data_dir))


def lp_fee_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each liquidity provider's fee earnings, allocated pro rata by shares held at accrual time."""
    return earnings.lp_fee_earnings(Ledger.read(spark, data_dir))


def vault_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaults by weekly fill volume."""
    return liquidity.vault_market_share(Ledger.read(spark, data_dir))


def cheapest_vault_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest vault that can currently fill each unfilled intent."""
    return liquidity.cheapest_vault_quote(Ledger.read(spark, data_dir))


def route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fill and settlement latency percentiles per route."""
    return routes.route_latency(Ledger.read(spark, data_dir))


def route_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intent count, volume and distinct senders by source, destination and day, with subtotals."""
    return routes.route_volume_rollup(Ledger.read(spark, data_dir))


def intent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intents by destination, maximum fee and funnel stage."""
    return routes.intent_funnel(Ledger.read(spark, data_dir))


def swap_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trade intents that were swapped, fell back or received less than their minimum output."""
    return routes.swap_quality(Ledger.read(spark, data_dir))


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender retention by weekly cohort."""
    return routes.sender_retention(Ledger.read(spark, data_dir))


def held_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds that receivers held for vaults, with their release times."""
    return receivers.held_funds(Ledger.read(spark, data_dir))


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receiver payments with the reimbursements recorded by vaults."""
    return receivers.settlement_reconciliation(Ledger.read(spark, data_dir))


def receiver_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily settlements by receiver deployment."""
    return receivers.receiver_migration(Ledger.read(spark, data_dir))


def router_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the router's running in-flight value and its headroom under the cap."""
    return control.router_in_flight(Ledger.read(spark, data_dir))


def in_flight_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intent's in-flight status on the router, flagging due and invalid releases."""
    return control.in_flight_backlog(Ledger.read(spark, data_dir))


def contract_settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and current value of every setting of the fixed contracts."""
    return control.contract_settings_history(Ledger.read(spark, data_dir))


def protocol_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative protocol counters and totals at the end of each day with activity."""
    return control.protocol_state_daily(Ledger.read(spark, data_dir))


def token_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's daily mints, burns, running supply and holder count."""
    return token_supply.token_supply_daily(Ledger.read(spark, data_dir))


def wide_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-precision holder balances, so no amount is lost to overflow."""
    return token_supply.wide_token_balances(Ledger.read(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses linked directly or transitively by intents."""
    return networks.address_clusters(Ledger.read(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in its chain's token transfer graph."""
    return networks.address_rank(Ledger.read(spark, data_dir))


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that funds from a duplicate fill could have reached."""
    return networks.fund_tracing(Ledger.read(spark, data_dir))


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fill size quantiles per vault and per chain."""
    return estimates.fill_quantiles(Ledger.read(spark, data_dir))


def approx_heavy_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter addresses in the raw logs and whether each is bound in the manifest."""
    return estimates.heavy_emitters(Ledger.read(spark, data_dir))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per chain and day, and estimate daily, weekly and cumulative active addresses from them."""
    with TableSet(spark, new_work_path(spark, "sketches")).draft() as draft:
        sketches = draft.replace(
            "address_sketches",
            estimates.daily_address_sketches(Ledger.read(spark, data_dir)),
        )
    return estimates.active_addresses(sketches)
