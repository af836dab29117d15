WITH paid AS (
  SELECT claim_id, greatest(coalesce(sum(covered_amount), 0), 0) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY claim_id),
services AS (
  SELECT id, claim_id, greatest(coalesce(price, 0), 0) AS due FROM (SELECT DISTINCT * FROM medical_services) WHERE claim_id IS NOT NULL),
settled AS (
  SELECT s.*, greatest(least(due, coalesce(paid, 0) - (sum(due) OVER (PARTITION BY s.claim_id ORDER BY id) - due)), 0) AS covered
  FROM services s LEFT JOIN paid USING (claim_id))
SELECT id AS service_id, claim_id, due, covered, due - covered AS open_amount FROM settled
