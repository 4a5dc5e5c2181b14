"""Registry of the ten entity views, keyed by their client-facing names."""

from eventledger.views.fills import fills
from eventledger.views.intents import intents, pending_intents
from eventledger.views.protocol import protocol_state
from eventledger.views.settlements import settlements
from eventledger.views.snapshots import fee_snapshots
from eventledger.views.vaults import house_vault, vault_flows, vault_policy, vaults

ENTITY_VIEWS = {
    "vault_policy": vault_policy,
    "fills": fills,
    "settlements": settlements,
    "vault_flows": vault_flows,
    "vaults": vaults,
    "fee_snapshots": fee_snapshots,
    "intents": intents,
    "pending_intents": pending_intents,
    "protocol_state": protocol_state,
    "vault": house_vault,
}

VIEW_DESCRIPTIONS = {
    "vault_policy": "One row per created vault, with its current fee policy and caps.",
    "fills": "One row per advance that a vault made for an intent, with how it was delivered.",
    "settlements": "One row per settlement of any receiver, with its outcome and any proof.",
    "vault_flows": "One row per created vault, with its balances, fees and last activity.",
    "vaults": "One row per created vault, with its policy, balances, utilisation and current fee.",
    "fee_snapshots": "One row per money movement of a vault, with the state after it, priced with today's policy.",
    "intents": "One row per intent, with its first fill and settlement on its own chain.",
    "pending_intents": "The intents without a fill on their own chain, settled and expired ones included.",
    "protocol_state": "One row of counters and totals per chain. Counters count events, not distinct intents.",
    "vault": "The row of vaults for each chain's first vault.",
}

# Descriptions for columns that are not self-explanatory. A column name has the same meaning in every view.
COLUMN_DESCRIPTIONS = {
    "chain_id": "The chain. Addresses repeat across chains, so it is part of every key.",
    "id": "A vault's address, an intent's id, or an event's transaction hash and log index.",
    "liquid_balance": "Deposits and reimbursements less withdrawals and advances, in base units. It may be negative.",
    "outstanding_exposure": "What the vault has advanced and not had cleared, in base units.",
    "utilisation_bps": "Exposure per 10,000 of liquid balance plus exposure, rounded half to even.",
    "current_fee_bps": "The fee per 10,000 of the tier that the unrounded utilisation reaches.",
    "accrued_protocol_fees": "The protocol's part of the vault's fees.",
    "total_fees_earned": "The protocol's and the liquidity providers' fees together.",
    "reserve_floor_bps": "The share of its capital, per 10,000, that the vault must keep liquid.",
    "max_fill_bps": "The largest share of its capital, per 10,000, that the vault may advance at once.",
    "max_exposure_bps": "The largest share of its capital, per 10,000, that the vault may have advanced.",
    "delivered_via": "SWAP, SWAP_FALLBACK after a failed swap, or USDC without one.",
    "outcome": "LP_REIMBURSED, RECIPIENT_FALLBACK or HELD_FOR_VAULT.",
    "counterparty": "The recipient of a fallback, otherwise the vault.",
    "held_for_vault": "The vault of a hold or of a reimbursement.",
    "via_proof": "Whether any receiver of the chain has a proof for the intent.",
    "fast_status": "FAST_FILLED once the intent has a fill on its own chain, otherwise PENDING.",
    "canonical_status": "SETTLED once the intent has a settlement on its own chain, otherwise PENDING.",
    "nonce": "The sender's nonce, as text because it uses all 256 bits.",
    "deadline": "The last time at which the intent may be filled, in Unix seconds.",
    "timestamp": "The time of the block, in Unix seconds.",
    "intents_fallen_back": "The number of failed swaps.",
    "pending_settlement_value": "What all vaults have advanced and not had cleared.",
    "oldest_unsettled_timestamp": "The time of the first fill ever while anything is outstanding, otherwise 0.",
    "updated_at_block": "The last block with activity. A change of settings is not activity.",
}
