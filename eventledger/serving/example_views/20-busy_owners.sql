-- The owners with more fills than the mean owner of their chain. Multiplying keeps the comparison exact.
WITH chains AS (
    SELECT chain_id, count(*) AS owners, sum(fill_count) AS all_fills FROM owner_totals GROUP BY chain_id
)
SELECT owner_totals.*
FROM owner_totals JOIN chains ON chains.chain_id = owner_totals.chain_id
WHERE CAST(fill_count AS DECIMAL(19, 0)) * owners > all_fills
