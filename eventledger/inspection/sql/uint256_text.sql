WITH words AS (
    SELECT block_hash, log_index, chain_id, unnest(range(length(data_hex) // 64)) AS place, lower(data_hex) AS data
    FROM (SELECT DISTINCT * FROM raw_logs)
    WHERE regexp_full_match(lower(data_hex), '0x[0-9a-f]+') AND length(data_hex) % 64 = 2
), converted AS (
    -- Three groups of 30 decimal digits, built up one hex digit at a time.
    SELECT *, ('1' || repeat('0', 30))::HUGEINT AS base,
           list_reduce([[0, 0, strpos('123456789abcdef', digit)]::HUGEINT[]
                        FOR digit IN string_split(substr(data, 64 * place + 3, 64), '')],
               lambda n, d: [n[1] * 16 + (n[2] * 16 + (n[3] * 16 + d[3]) // base) // base,
                             (n[2] * 16 + (n[3] * 16 + d[3]) // base) % base,
                             (n[3] * 16 + d[3]) % base]) AS groups
    FROM words
)
SELECT block_hash, log_index, chain_id, place,
       array_to_string([lpad(part::VARCHAR, 30, '0') FOR part IN groups], '')::BIGNUM::VARCHAR AS value
FROM converted
