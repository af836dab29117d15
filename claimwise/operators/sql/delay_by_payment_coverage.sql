-- Mean response days of claims paid in part versus in full, judged by payments.
WITH paid AS (SELECT claim_id, SUM(covered_amount) AS paid FROM payments GROUP BY claim_id),
rows AS (
  SELECT c.responded - c.submitted AS d, COALESCE(paid.paid = c.total, FALSE) AS full_paid
  FROM claims c JOIN paid ON c.id = paid.claim_id
  WHERE c.total IS NOT NULL AND c.submitted IS NOT NULL AND c.responded IS NOT NULL)
SELECT (SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE
          (sign(SUM(d)) * ((2 * 100 * abs(CAST(SUM(d) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)))) / 100.0 END
        FROM rows WHERE NOT full_paid) AS avg_partially,
       (SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE
          (sign(SUM(d)) * ((2 * 100 * abs(CAST(SUM(d) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)))) / 100.0 END
        FROM rows WHERE full_paid) AS avg_totally
