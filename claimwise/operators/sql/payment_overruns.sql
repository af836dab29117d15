-- Claims whose payments add up to more than the claim total.
WITH paid AS (SELECT claim_id, SUM(covered_amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY claim_id)
SELECT c.id AS claim_id, c.insurer_id, c.total, CAST(paid.paid AS DECIMAL(38,2)) AS total_paid,
       CAST(paid.paid - c.total AS DECIMAL(38,2)) AS excess
FROM (SELECT DISTINCT * FROM claims) c JOIN paid ON c.id = paid.claim_id WHERE paid.paid > c.total
