-- uses: numeric_transfers
-- Both ends of every transfer, without the zero address.
SELECT * FROM (
    SELECT chain_id, token, block_number, pos, day, to_address AS holder, amount AS change FROM numeric_transfers
    UNION ALL
    SELECT chain_id, token, block_number, pos, day, from_address, -amount FROM numeric_transfers
)
WHERE holder <> '0x' || repeat('0', 40)
