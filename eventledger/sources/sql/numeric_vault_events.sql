-- Vault events with numeric amounts, their emitter as vault and their position as pos.
SELECT * EXCLUDE (input_amount, output_amount, fee_amount, amount_out, usdc_delivered, assets, shares,
                  amount_received, exposure_cleared, to_protocol, to_lps),
       TRY_CAST(nullif(regexp_extract(
           COLUMNS(['input_amount', 'output_amount', 'fee_amount', 'amount_out', 'usdc_delivered', 'assets', 'shares',
                    'amount_received', 'exposure_cleared', 'to_protocol', 'to_lps']), '^[0-9]+$'), '') AS DECIMAL(38,
                    0)),
       address AS vault,
       [block_number, log_index] AS pos
FROM vault_events
