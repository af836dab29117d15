-- Mean response days per insurer name, truncated toward zero.
SELECT i.insurer_company, CAST(trunc(AVG(c.responded - c.submitted)) AS BIGINT) AS avg_response_time
FROM claims c JOIN insurers i ON c.insurer_id = i.id
WHERE c.responded IS NOT NULL
GROUP BY i.insurer_company
