-- Per insurers row: claims received, answered, rejected, mean response days, amount paid.
WITH paid AS (SELECT claim_id, SUM(covered_amount) AS paid FROM payments GROUP BY claim_id),
m AS (
  SELECT c.insurer_id, COUNT(*) AS n, COUNT(c.responded) AS answered,
         COUNT(*) FILTER (WHERE c.overall_status = 'rejected') AS rejected,
         AVG(c.responded - c.submitted) AS avg_days, SUM(paid.paid) AS paid
  FROM claims c LEFT JOIN paid ON c.id = paid.claim_id GROUP BY c.insurer_id)
SELECT i.id AS insurer_id, i.insurer_company, COALESCE(m.n, 0) AS num_claims,
       COALESCE(m.answered, 0) AS num_answered, COALESCE(m.rejected, 0) AS num_rejected,
       CAST(m.avg_days AS DOUBLE) AS avg_response_days,
       CAST(COALESCE(m.paid, 0) AS DECIMAL(38,2)) AS total_paid
FROM insurers i LEFT JOIN m ON m.insurer_id = i.id
