-- uses: signed_deltas
WITH moves AS (
    SELECT *, make_timestamp(block_timestamp * 1000000)::DATE AS moved_on
    FROM signed_deltas SEMI JOIN vault_created USING (chain_id, vault)
), spans AS (
    SELECT chain_id, vault, min(moved_on) AS first_day, max(max(moved_on)) OVER (PARTITION BY chain_id) AS last_day
    FROM moves
    GROUP BY chain_id, vault
), closing AS (
    SELECT chain_id, vault, day, ifnull(sum(liquid_change), 0) AS liquid, ifnull(sum(exposure_change), 0) AS exposure,
           count(*) FILTER (moved_on = day) AS movement_count
    FROM (SELECT chain_id, vault, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans)
    JOIN moves USING (chain_id, vault)
    WHERE moved_on <= day
    GROUP BY chain_id, vault, day
)
SELECT chain_id, vault, day, liquid AS liquid_balance, exposure AS outstanding_exposure,
       if(liquid + exposure > 0, (exposure::DOUBLE * 10000 / (liquid + exposure)::DOUBLE)::BIGINT,
           0) AS utilisation_bps,
       movement_count
FROM closing
