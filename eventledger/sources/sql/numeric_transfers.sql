-- Token transfers with numeric amounts.
SELECT * REPLACE (TRY_CAST(nullif(regexp_extract(amount, '^[0-9]+$'), '') AS DECIMAL(38, 0)) AS amount),
       address AS token,
       [block_number, log_index] AS pos,
       make_timestamp(block_timestamp * 1000000)::DATE AS day
FROM token_transfers
