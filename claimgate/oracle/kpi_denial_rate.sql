SELECT batch_date, CASE WHEN claim_count = 0 THEN 0.0 ELSE denied_claim_count / claim_count END AS denial_rate FROM claims_mart
