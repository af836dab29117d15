-- The insurer name with the largest covered sum; ties to the smaller name.
SELECT i.insurer_company, CAST(SUM(p.covered_amount) AS DECIMAL(38,2)) AS total_covered
FROM insurers i JOIN claims c ON i.id = c.insurer_id JOIN payments p ON p.claim_id = c.id
GROUP BY i.insurer_company
ORDER BY total_covered DESC NULLS LAST, i.insurer_company ASC
LIMIT 1
