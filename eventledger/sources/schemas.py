"""Explicit schemas for the input tables. Skipping schema inference means opening a table triggers no Spark job.

Amounts, shares and nonces are uint256 values stored as exact decimal strings.
"""

_EVENT_ENVELOPE_SCHEMA = """
    chain_id bigint, block_number bigint, log_index bigint, block_hash string, block_timestamp bigint,
    tx_hash string, address string, indexed_at timestamp"""

EVENT_SCHEMAS = {
    "intent_created": f"""{_EVENT_ENVELOPE_SCHEMA},
        intent_id string, sender string, recipient string, intent_version bigint, input_token string,
        amount string, source_chain_id bigint, destination_chain_id bigint, max_fee_bps bigint,
        deadline decimal(20,0), nonce string, token_out string, target_min_out string, settlement_ref string""",
    "vault_created": f"""{_EVENT_ENVELOPE_SCHEMA},
        vault string, owner string, label string, policy string,
        reserve_floor_bps bigint, max_fill_bps bigint, max_exposure_bps bigint""",
    "vault_events": f"""{_EVENT_ENVELOPE_SCHEMA},
        event_name string, intent_id string, recipient string, signer string, input_amount string,
        output_amount string, fee_amount string, fee_bps bigint, token_out string, amount_out string,
        usdc_delivered string, caller string, receiver string, share_owner string, assets string, shares string,
        amount_received string, exposure_cleared string, to_protocol string, to_lps string, paused string,
        policy string, max_fill_bps bigint, max_exposure_bps bigint, reserve_floor_bps bigint,
        owner string, asset string""",
    "receiver_events": f"""{_EVENT_ENVELOPE_SCHEMA},
        contract_alias string, event_name string, intent_id string, amount string, vault string,
        recipient string, outcome bigint, cctp_nonce string""",
    "control_events": f"{_EVENT_ENVELOPE_SCHEMA}, contract_alias string, event_name string, params string",
    "token_transfers": f"{_EVENT_ENVELOPE_SCHEMA}, from_address string, to_address string, amount string",
}

SCHEMAS = {
    **EVENT_SCHEMAS,
    "chain_heads": "chain_id bigint, chain_name string, tip bigint, tip_timestamp bigint, finalized bigint",
    "contract_bindings": "chain_id bigint, contract_alias string, address string, start_block bigint, abi_name string",
    "abi_events": """
        abi_name string, event_name string, topic0 string, listed boolean,
        inputs array<struct<param_name:string, param_type:string, is_indexed:boolean>>""",
    "raw_logs": """
        chain_id bigint, block_number bigint, block_hash string, tx_hash string, log_index bigint,
        address string, topics array<string>, data_hex string""",
    "block_headers": """
        chain_id bigint, block_number bigint, block_hash string, block_timestamp bigint, fetched_at timestamp""",
    "lookups": "request_id bigint, chain_id bigint, route string, arg string, requested_at timestamp",
}

# Metadata columns that identify an event's position and type. All other columns are event parameters.
ENVELOPE = (
    "chain_id",
    "block_number",
    "log_index",
    "block_hash",
    "block_timestamp",
    "tx_hash",
    "address",
    "indexed_at",
    "contract_alias",
    "event_name",
)

# Contract aliases and event names that are constant within a table and therefore not stored as columns.
IMPLIED_COLUMNS = {
    "intent_created": {
        "contract_alias": "intent_router",
        "event_name": "IntentCreated",
    },
    "vault_created": {"contract_alias": "vault_factory", "event_name": "VaultCreated"},
    "vault_events": {"contract_alias": "liquidity_vault"},
    "token_transfers": {"contract_alias": "token", "event_name": "Transfer"},
}
