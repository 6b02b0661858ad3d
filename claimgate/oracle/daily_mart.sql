SELECT batch_date, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(COALESCE(sum(claim_amount_incurred), 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(count_if(claim_status = 'PAID') AS BIGINT) AS paid_claim_count,
       CAST(count_if(claim_status = 'DENIED') AS BIGINT) AS denied_claim_count,
       TIMESTAMP '2026-04-01 07:00:00' AS refresh_ts
FROM claim_state GROUP BY 1
