-- uses: settlements
SELECT chain_id, make_timestamp(timestamp * 1000000)::DATE AS day, receiver, count(*) AS settlement_count,
       count(*) FILTER (outcome = 'LP_REIMBURSED') AS reimbursed,
       count(*) FILTER (outcome = 'RECIPIENT_FALLBACK') AS fallbacks,
       count(*) FILTER (outcome = 'HELD_FOR_VAULT') AS held,
       count(*) FILTER (via_proof) AS with_proof, ifnull(sum(amount), 0) AS volume,
       count(*) / sum(count(*)) OVER (PARTITION BY chain_id, day) AS share
FROM settlements
GROUP BY chain_id, day, receiver
