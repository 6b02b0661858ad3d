SELECT batch_date, CAST(count(*) AS BIGINT) AS rows FROM claim_state GROUP BY 1
