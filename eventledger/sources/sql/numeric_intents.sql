-- Intents with numeric amounts.
SELECT * EXCLUDE (amount, target_min_out),
       TRY_CAST(nullif(regexp_extract(COLUMNS(['amount', 'target_min_out']), '^[0-9]+$'), '') AS DECIMAL(38, 0)),
       token_out <> '0x' || repeat('0', 40) AS is_trade,
       make_timestamp(block_timestamp * 1000000)::DATE AS day
FROM intent_created
