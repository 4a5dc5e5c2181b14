SELECT f.chain_id, f.block_number, f.log_index, f.intent_id, i.chain_id AS source_chain_id, f.address AS vault,
       f.fee_bps,
       f.block_timestamp - i.block_timestamp AS delay_seconds
FROM vault_events f JOIN intent_created i ON i.intent_id = f.intent_id AND i.destination_chain_id = f.chain_id
WHERE f.event_name = 'FastFilled' AND delay_seconds BETWEEN -60 AND 3600
  AND epoch_us(f.indexed_at) <= (f.block_timestamp + 21600) * 1000000
  AND epoch_us(i.indexed_at) <= (i.block_timestamp + 21600) * 1000000
