-- uses: vaults
SELECT chain_id, id AS vault, liquid_balance, outstanding_exposure,
       outstanding_exposure::DOUBLE * 10000 / nullif(greatest(liquid_balance + outstanding_exposure, 0), 0) AS ratio,
       utilisation_bps
FROM vaults
