-- uses: numeric_vault_events, signed_deltas
WITH before AS (
    SELECT e.chain_id, e.block_number, e.log_index, e.vault, e.intent_id, e.event_name, e.output_amount,
           ifnull(sum(liquid_change) OVER earlier, 0) AS liquid,
           ifnull(sum(exposure_change) OVER earlier, 0) AS exposure,
           greatest(liquid + exposure, 0) AS capital,
           ifnull(arg_max(e.max_fill_bps, e.pos) FILTER (e.event_name = 'FillLimitsConfigured') OVER earlier,
                  c.max_fill_bps) AS fill_bps,
           ifnull(arg_max(e.max_exposure_bps, e.pos) FILTER (e.event_name = 'FillLimitsConfigured') OVER earlier,
                  c.max_exposure_bps) AS exposure_bps,
           ifnull(arg_max(e.reserve_floor_bps, e.pos) FILTER (e.event_name = 'ReserveFloorConfigured') OVER earlier,
                  c.reserve_floor_bps) AS floor_bps
    FROM numeric_vault_events e
    LEFT JOIN signed_deltas d USING (chain_id, block_number, log_index)
    JOIN vault_created c ON c.chain_id = e.chain_id AND c.vault = e.vault
    WINDOW earlier AS (PARTITION BY e.chain_id, e.vault ORDER BY e.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tested AS (
    SELECT *, capital::HUGEINT % 10000 * limit_bps AS low_part,
           capital::HUGEINT // 10000 * limit_bps + low_part // 10000 AS whole_limit
    FROM before, LATERAL (VALUES
        ('fill_cap', fill_bps, output_amount),
        ('exposure_cap', exposure_bps, exposure + output_amount),
        ('reserve_floor', floor_bps, liquid - output_amount)
    ) rules(rule, limit_bps, tested_amount)
    WHERE event_name = 'FastFilled'
)
SELECT chain_id, block_number, log_index, rule, vault, intent_id, capital, limit_bps, tested_amount
FROM tested
WHERE if(rule = 'reserve_floor', tested_amount::HUGEINT < whole_limit + sign(low_part % 10000),
         tested_amount::HUGEINT > whole_limit)
