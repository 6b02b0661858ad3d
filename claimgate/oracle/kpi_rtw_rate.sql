SELECT batch_date, CASE WHEN claim_count = 0 THEN 0.0 ELSE paid_claim_count / claim_count END AS rtw_rate FROM claims_mart
