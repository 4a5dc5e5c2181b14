"""Reference SQL mappings and execution plan tests for the named queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from eventledger.cli import get_named_queries
from eventledger.session import settings
from tests.support import executed_plan

QUERIES = get_named_queries()

# Reference SQL file for each query whose result table name differs from the query name.
RESULT_TABLES = {
    "decode_events": "decoded_intents",
    "decode_nested": "decoded_policies",
    "with_block_time": "timed_logs",
    "publish_entity_views": "view_row_counts",
    "logs_to_protocol_state": "protocol_state_from_logs",
    "logs_to_vaults": "vaults_from_logs",
    "upsert_intents": "cross_chain_intents",
    "upsert_vault_flows": "vault_flows",
    "stream_fee_snapshots": "positioned_fee_snapshots",
    "stream_fill_matches": "prompt_fills",
    "stream_fill_windows": "fill_windows",
    "sql_views": "busy_owners",
    "adhoc_sql": "delivery_mix",
    "export_exact_json": "fill_json_lines",
    "approx_heavy_emitters": "heavy_emitters",
}

# These queries have no exact SQL equivalent. They are tested against brute force, error bounds or held-out data.
TESTED_ELSEWHERE = {
    "address_rank",
    "approx_active_addresses",
    "approx_fill_quantiles",
    "demand_forecast",
    "entity_by_id",
    "fill_probability",
    "settlement_delay_model",
    "vault_anomalies",
}

_LOW_IO_QUERIES = ("invariant_checks", "entity_by_id", "vault_state", "house_vault")
_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the plan of each Parquet write, since the plan of a materialized result shows only the final read."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_lookups_and_checks_limit_scans_and_filter_before_aggregating(spark, messy_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plans = {
            name: executed_plan(QUERIES[name](spark, messy_dir))
            for name in _LOW_IO_QUERIES
        }
    scans = {
        name: re.findall(r"FileScan.*vault_events\.parquet.*", plan)
        for name, plan in plans.items()
    }
    assert len(scans["invariant_checks"]) == 2
    assert "GreaterThanOrEqual(block_number" in scans["entity_by_id"][0]
    for name in ("vault_state", "house_vault"):
        assert (
            "LeftSemi"
            in plans[name][
                plans[name].index("partial_sum") : plans[name].index(scans[name][0])
            ]
        )
