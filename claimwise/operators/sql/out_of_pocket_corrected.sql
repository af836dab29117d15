-- Per non-NULL claimant: claimed minus paid, with missing sums as zero.
WITH paid AS (
  SELECT c.patient_id, SUM(p.covered_amount) AS covered
  FROM claims c JOIN payments p ON c.id = p.claim_id GROUP BY c.patient_id),
claimed AS (
  SELECT patient_id, COALESCE(SUM(total), 0) AS sum_total
  FROM claims WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT claimed.patient_id,
       CAST(sum_total AS DECIMAL(38,2)) AS sum_total,
       CAST(COALESCE(covered, 0) AS DECIMAL(38,2)) AS total_covered,
       CAST(sum_total - COALESCE(covered, 0) AS DECIMAL(38,2)) AS out_of_pocket
FROM claimed LEFT JOIN paid ON claimed.patient_id = paid.patient_id
