-- Per insurer, the share of rejected claims submitted in August versus September.
WITH counts AS (
  SELECT insurer_id,
         COUNT(*) FILTER (WHERE month(submitted) = 8) AS nb,
         COUNT(*) FILTER (WHERE month(submitted) = 8 AND overall_status = 'rejected') AS rb,
         COUNT(*) FILTER (WHERE month(submitted) = 9) AS na,
         COUNT(*) FILTER (WHERE month(submitted) = 9 AND overall_status = 'rejected') AS ra
  FROM claims WHERE month(submitted) IN (8, 9) GROUP BY insurer_id)
SELECT insurer_id,
       CASE WHEN nb = 0 THEN NULL ELSE rb * 1.0 / nb END AS before_rate,
       CASE WHEN na = 0 THEN NULL ELSE ra * 1.0 / na END AS after_rate,
       CASE WHEN nb > 0 AND na > 0 AND ra * nb < rb * na THEN 'Improved' ELSE 'Not Improved' END AS status
FROM counts
