WITH RECURSIVE links AS (
    SELECT sender AS address, recipient AS neighbour FROM intent_created
    UNION SELECT recipient, sender FROM intent_created
), labels(address, label) AS (
    -- Only an address below all its neighbours can be the least of a cluster.
    SELECT address, address FROM links GROUP BY address HAVING address <= min(neighbour)
    UNION
    SELECT neighbour, label FROM labels JOIN links USING (address) WHERE label < neighbour
), members AS (
    SELECT address, min(label) AS cluster_id,
           (SELECT count(*) FROM intent_created i WHERE i.sender = labels.address) AS sent
    FROM labels
    GROUP BY address
)
SELECT address, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       (sum(sent) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_intents
FROM members
