WITH billed AS (
  SELECT c.patient_id, m.service_type, m.price, c.id AS claim_id, min(c.submitted) AS day
  FROM claims c JOIN medical_services m ON m.claim_id = c.id
  WHERE c.patient_id IS NOT NULL AND m.service_type IS NOT NULL AND m.price IS NOT NULL
  GROUP BY ALL HAVING min(c.submitted) IS NOT NULL),
pairs AS (
  SELECT *, lag(claim_id) OVER w AS earlier_claim_id, CAST(day - lag(day) OVER w AS INTEGER) AS days_apart FROM billed
  WINDOW w AS (PARTITION BY patient_id, service_type, price ORDER BY day, claim_id))
SELECT patient_id, service_type, price, claim_id, earlier_claim_id, days_apart FROM pairs WHERE days_apart <= 30
