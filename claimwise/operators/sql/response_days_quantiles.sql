-- Exact median and 90th percentile (smallest d with at least q*n values <= d) per insurer name.
WITH d AS (
  SELECT i.insurer_company, c.responded - c.submitted AS days
  FROM claims c JOIN insurers i ON i.id = c.insurer_id
  WHERE c.submitted IS NOT NULL AND c.responded IS NOT NULL),
h AS (SELECT insurer_company, days, COUNT(*) AS k FROM d GROUP BY insurer_company, days),
r AS (SELECT *, SUM(k) OVER (PARTITION BY insurer_company ORDER BY days) AS running,
             SUM(k) OVER (PARTITION BY insurer_company) AS n FROM h)
SELECT insurer_company, CAST(MAX(n) AS BIGINT) AS n_answered,
       CAST(MIN(days) FILTER (WHERE running * 2 >= n) AS DOUBLE) AS p50_days,
       CAST(MIN(days) FILTER (WHERE running * 10 >= n * 9) AS DOUBLE) AS p90_days
FROM r GROUP BY insurer_company
