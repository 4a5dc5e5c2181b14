WITH ends AS (
    SELECT *, unnest(list_distinct([from_address, to_address])) AS holder,
           if(regexp_full_match(amount, '[0-9]+'), amount, '0') AS digits
    FROM token_transfers
)
SELECT chain_id, address AS token, holder,
       (sum(if(holder = to_address, digits, '0')::BIGNUM)
           - sum(if(holder = from_address, digits, '0')::BIGNUM))::VARCHAR
           AS balance,
       count(*) FILTER (length(ltrim(digits, '0')) > 38) AS wide_transfers
FROM ends
WHERE holder <> '0x' || repeat('0', 40)
GROUP BY ALL
