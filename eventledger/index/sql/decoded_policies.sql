-- uses: accepted_logs
SELECT chain_id, block_number, log_index, event_name,
       if(event_name = 'VaultCreated', params['vault'], address) AS vault,
       params['owner'] AS owner, params['label'] AS label, params['policy'] AS policy,
       params['reserveFloorBps']::BIGINT AS reserveFloorBps, params['maxFillBps']::BIGINT AS maxFillBps,
       params['maxExposureBps']::BIGINT AS maxExposureBps
FROM accepted_logs
WHERE event_name IN ('VaultCreated', 'FeePolicyConfigured')
