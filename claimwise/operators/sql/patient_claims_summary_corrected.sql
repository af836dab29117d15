-- Per distinct (patients.id, first_name) with claims: each claim and payment once.
WITH paid AS (
  SELECT claim_id, SUM(covered_amount) AS paid FROM payments GROUP BY claim_id),
per_patient AS (
  SELECT c.patient_id, COUNT(*) AS n, COALESCE(SUM(c.total), 0) AS amount,
         COALESCE(SUM(paid.paid), 0) AS paid,
         SUM(CASE WHEN c.overall_status = 'approved' THEN 1 ELSE 0 END) AS approved
  FROM claims c LEFT JOIN paid ON c.id = paid.claim_id
  WHERE c.patient_id IS NOT NULL GROUP BY c.patient_id),
pairs AS (SELECT DISTINCT id, first_name FROM patients)
SELECT pp.patient_id, pairs.first_name, CAST(n AS BIGINT) AS total_claims,
       CAST(amount AS DECIMAL(38,2)) AS total_claim_amount,
       CAST(paid AS DECIMAL(38,2)) AS total_paid,
       CAST(amount - paid AS DECIMAL(38,2)) AS outstanding_balance,
       ((2 * 10000 * CAST(approved AS HUGEINT) + n) // (2 * n)) / 100.0 AS approval_rate
FROM per_patient pp JOIN pairs ON pairs.id = pp.patient_id
