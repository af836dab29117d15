-- Claims, answers, claimed and paid amounts per 'YYYY-MM' of submission.
WITH paid AS (SELECT claim_id, SUM(covered_amount) AS paid FROM payments GROUP BY claim_id)
SELECT strftime(c.submitted, '%Y-%m') AS year_month,
       COUNT(*) AS num_claims, COUNT(c.responded) AS num_answered,
       CAST(SUM(c.total) AS DECIMAL(38,2)) AS sum_total,
       CAST(COALESCE(SUM(paid.paid), 0) AS DECIMAL(38,2)) AS total_paid
FROM claims c LEFT JOIN paid ON c.id = paid.claim_id
GROUP BY strftime(c.submitted, '%Y-%m')
