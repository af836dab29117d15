-- Per distinct claims row: services billed, payments and the remaining balance.
WITH c AS (SELECT DISTINCT * FROM claims),
s AS (SELECT claim_id, COUNT(*) AS n, SUM(price) AS total FROM (SELECT DISTINCT * FROM medical_services) GROUP BY claim_id),
p AS (SELECT claim_id, COUNT(*) AS n, SUM(covered_amount) AS total FROM (SELECT DISTINCT * FROM payments) GROUP BY claim_id)
SELECT c.id AS claim_id, c.patient_id, c.overall_status, c.total,
       COALESCE(s.n, 0) AS num_services, CAST(COALESCE(s.total, 0) AS DECIMAL(38,2)) AS service_sum,
       COALESCE(p.n, 0) AS num_payments, CAST(COALESCE(p.total, 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(c.total - COALESCE(p.total, 0) AS DECIMAL(38,2)) AS balance
FROM c LEFT JOIN s ON s.claim_id = c.id LEFT JOIN p ON p.claim_id = c.id
