-- uses: totals_by_key, signed_deltas
SELECT chain_id, vault,
       ifnull(COLUMNS(['total_deposited', 'total_withdrawn', 'advanced', 'received', 'cleared',
                       'liquid_balance', 'outstanding_exposure']), 0)
FROM totals_by_key
JOIN (SELECT chain_id, vault, sum(liquid_change) AS liquid_balance, sum(exposure_change) AS outstanding_exposure
      FROM signed_deltas GROUP BY ALL) USING (chain_id, vault)
