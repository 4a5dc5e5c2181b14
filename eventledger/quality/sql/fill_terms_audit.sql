-- uses: fill_events, numeric_intents
SELECT chain_id, block_number, log_index, rule, intent_id, vault
FROM (
    SELECT f.chain_id, f.block_number, f.log_index, intent_id, f.vault,
           f.chain_id <> i.destination_chain_id AS wrong_chain, f.recipient <> i.recipient AS wrong_recipient,
           f.input_amount <> i.amount AS wrong_amount, f.fee_bps > i.max_fee_bps AS fee_above_max,
           f.block_timestamp > i.deadline AS after_deadline,
           f.output_amount::UHUGEINT + f.fee_amount::UHUGEINT <> f.input_amount::UHUGEINT AS bad_split
    FROM fill_events f JOIN numeric_intents i USING (intent_id)
) UNPIVOT (broken FOR rule IN (wrong_chain, wrong_recipient, wrong_amount, fee_above_max, after_deadline, bad_split))
WHERE broken
