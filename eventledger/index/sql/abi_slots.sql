-- One row per word of each listed event: which topic or data word it is, and how many hex digits it may use.
WITH params AS (
    SELECT abi_name, topic0, unnest(inputs, recursive := true), generate_subscripts(inputs, 1) AS param_place,
           1 + len([1 FOR input IN inputs IF input.is_indexed]) AS topic_count
    FROM abi_events
    WHERE listed
), members AS (
    SELECT *, unnest(types) AS member_type, generate_subscripts(types, 1) AS member_place
    FROM (SELECT *, string_split(trim(param_type, '()'), ',') AS types FROM params)
)
SELECT abi_name, topic0, topic_count, param_place, param_name, param_type, is_indexed, member_type, member_place,
       row_number() OVER (PARTITION BY abi_name, topic0, is_indexed ORDER BY param_place, member_place) AS word_place,
       CASE member_type WHEN 'address' THEN 40 WHEN 'bytes32' THEN 64 WHEN 'bool' THEN 1 WHEN 'string' THEN 8
                        ELSE TRY_CAST(member_type[5:] AS INT) // 4 END AS digits
FROM members
