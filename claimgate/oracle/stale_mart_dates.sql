WITH r AS (SELECT batch_date, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(COALESCE(sum(claim_amount_incurred), 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(count_if(claim_status = 'PAID') AS BIGINT) AS paid_claim_count,
       CAST(count_if(claim_status = 'DENIED') AS BIGINT) AS denied_claim_count,
       TIMESTAMP '2026-04-01 07:00:00' AS refresh_ts
FROM claim_state GROUP BY 1)
SELECT COALESCE(m.batch_date, r.batch_date) AS batch_date,
       CASE WHEN m.batch_date IS NOT NULL AND r.batch_date IS NOT NULL THEN
              CASE WHEN m.claim_count IS NOT DISTINCT FROM r.claim_count AND m.total_amount IS NOT DISTINCT FROM r.total_amount
                        AND m.paid_claim_count IS NOT DISTINCT FROM r.paid_claim_count
                        AND m.denied_claim_count IS NOT DISTINCT FROM r.denied_claim_count THEN 'MATCH' ELSE 'STALE' END
            WHEN m.batch_date IS NOT NULL THEN 'ONLY_IN_MART' ELSE 'MISSING_IN_MART' END AS state,
       m.claim_count AS stored_count, r.claim_count AS rebuilt_count
FROM claims_mart m FULL OUTER JOIN r ON m.batch_date = r.batch_date
