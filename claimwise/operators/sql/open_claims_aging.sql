-- Open claims per insurer by days since submission, up to the latest submission date.
WITH latest AS (SELECT MAX(submitted) AS d FROM claims),
aged AS (
  SELECT c.insurer_id, c.total, latest.d - c.submitted AS waited
  FROM (SELECT DISTINCT * FROM claims) c, latest WHERE c.responded IS NULL AND c.submitted IS NOT NULL)
SELECT insurer_id,
       CASE WHEN waited <= 30 THEN '0-30' WHEN waited <= 90 THEN '31-90'
            WHEN waited <= 365 THEN '91-365' ELSE 'over 365' END AS age_bucket,
       COUNT(*) AS num_open, CAST(SUM(total) AS DECIMAL(38,2)) AS open_amount
FROM aged GROUP BY 1, 2
