-- Mean of per-claim mean response days, for priced-partially versus priced-fully claims.
WITH groups AS (
  SELECT c.id, c.total, ROUND(SUM(m.price), 2) AS s,
         AVG(c.responded - c.submitted) AS delay
  FROM medical_services m JOIN claims c ON m.claim_id = c.id
  GROUP BY c.id, c.total)
SELECT CAST(ROUND((SELECT AVG(delay) FROM groups WHERE s <> total), 2) AS DOUBLE) AS avg_partially,
       CAST(ROUND((SELECT AVG(delay) FROM groups WHERE s = total), 2) AS DOUBLE) AS avg_totally
