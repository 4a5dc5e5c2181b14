-- uses: abi_slots
-- Every distinct log decoded under every ABI that lists its first topic, where it is well-formed.
WITH logs AS (
    SELECT DISTINCT chain_id, block_hash, log_index, [lower(topic) FOR topic IN topics] AS topics,
           lower(data_hex) AS data
    FROM raw_logs
), cut AS (
    SELECT *, if(is_indexed, topics[word_place + 1][3:], substr(data, 64 * word_place - 61, 64)) AS word,
           if(member_type = 'string', 3 + 2 * TRY_CAST('0x' || right(word, 8) AS BIGINT), NULL) AS length_at,
           data[length_at : length_at + 63] AS length_word,
           TRY_CAST('0x' || right(length_word, 8) AS BIGINT) AS byte_count,
           data[length_at + 64 : length_at + 63 + 2 * byte_count] AS content
    FROM logs JOIN abi_slots ON topic0 = topics[1]
    WHERE len(topics) = topic_count
      AND len([1 FOR topic IN topics IF regexp_full_match(topic, '0x[0-9a-f]{64}')]) = topic_count
      AND regexp_full_match(data, '0x[0-9a-f]*') AND length(data) % 64 = 2
), converted AS (
    -- Three groups of 30 decimal digits, built up one hex digit at a time.
    SELECT *, ('1' || repeat('0', 30))::HUGEINT AS base,
           list_reduce([[0, 0, strpos('123456789abcdef', digit)]::HUGEINT[] FOR digit IN string_split('0' || word, '')],
               lambda n, d: [n[1] * 16 + (n[2] * 16 + (n[3] * 16 + d[3]) // base) // base,
                             (n[2] * 16 + (n[3] * 16 + d[3]) // base) % base,
                             (n[3] * 16 + d[3]) % base]) AS groups
    FROM cut
), texts AS (
    SELECT *, CASE
        WHEN length(word) < 64 OR length(ltrim(word, '0')) > digits THEN NULL
        WHEN member_type IN ('address', 'bytes32') THEN '0x' || right(word, digits)
        WHEN member_type = 'bool' THEN CASE right(word, 1) WHEN '0' THEN 'false' WHEN '1' THEN 'true' END
        WHEN member_type <> 'string' THEN regexp_extract(
            array_to_string([lpad(part::VARCHAR, 30, '0') FOR part IN groups], ''), '^0*(.+)$', 1)
        WHEN regexp_full_match(length_word, '0{56}.{8}') AND length(content) = 2 * byte_count
            THEN try(decode(unhex(content)))
        END AS text
    FROM converted
), params AS (
    SELECT chain_id, block_hash, log_index, abi_name, param_place, param_name,
           CASE WHEN count(text) < count(*) THEN NULL
                WHEN param_type LIKE '(%' THEN '["' || string_agg(text, '","' ORDER BY member_place) || '"]'
                ELSE min(text) END AS text
    FROM texts
    GROUP BY chain_id, block_hash, log_index, abi_name, param_place, param_name, param_type
)
SELECT chain_id, block_hash, log_index, abi_name,
       list(text ORDER BY param_place) AS param_values,
       map(list(param_name ORDER BY param_place), list(text ORDER BY param_place)) AS params
FROM params
GROUP BY chain_id, block_hash, log_index, abi_name
HAVING count(text) = count(*)
