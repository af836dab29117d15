-- Per distinct patient id: premium records, unpaid, monthly, paid amounts and claimed amounts.
WITH pr AS (
  SELECT patient_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE amount IS NULL) AS unpaid,
         COUNT(*) FILTER (WHERE frequency = 'monthly') AS monthly, SUM(amount) AS paid
  FROM (SELECT DISTINCT * FROM premiums) GROUP BY patient_id),
cl AS (SELECT patient_id, SUM(total) AS claimed FROM (SELECT DISTINCT * FROM claims) GROUP BY patient_id)
SELECT p.id AS patient_id, COALESCE(pr.n, 0) AS num_premiums, COALESCE(pr.unpaid, 0) AS num_unpaid,
       COALESCE(pr.monthly, 0) AS num_monthly, CAST(COALESCE(pr.paid, 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(COALESCE(cl.claimed, 0) AS DECIMAL(38,2)) AS total_claimed
FROM (SELECT DISTINCT id FROM patients WHERE id IS NOT NULL) p
LEFT JOIN pr ON pr.patient_id = p.id LEFT JOIN cl ON cl.patient_id = p.id
