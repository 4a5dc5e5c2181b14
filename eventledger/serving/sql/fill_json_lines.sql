-- uses: fills
SELECT chain_id, block_number, id, to_json(exact)::VARCHAR AS line
FROM (
    SELECT * REPLACE (input_amount::VARCHAR AS input_amount, output_amount::VARCHAR AS output_amount,
                      fee_amount::VARCHAR AS fee_amount, amount_out::VARCHAR AS amount_out)
    FROM fills
) exact
