WITH cells AS (
    SELECT chain_id, block_number, 'intent_created' AS source_table, column_name, text
    FROM intent_created UNPIVOT INCLUDE NULLS (text FOR column_name IN (amount, nonce, target_min_out))
    UNION ALL
    SELECT chain_id, block_number, 'vault_events', column_name, text
    FROM vault_events UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        input_amount, output_amount, fee_amount, amount_out, usdc_delivered, assets, shares,
        amount_received, exposure_cleared, to_protocol, to_lps))
    UNION ALL SELECT chain_id, block_number, 'receiver_events', 'amount', amount FROM receiver_events
    UNION ALL SELECT chain_id, block_number, 'token_transfers', 'amount', amount FROM token_transfers
)
SELECT chain_id, source_table, column_name, count(text) AS value_count, count(*) FILTER (overflows) AS overflow_count,
       min(block_number) FILTER (overflows) AS first_overflow_block
FROM (SELECT *, NOT regexp_full_match(text, '[0-9]+') OR length(ltrim(text, '0')) > 38 AS overflows FROM cells)
GROUP BY ALL
