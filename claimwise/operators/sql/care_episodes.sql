WITH visits AS (SELECT DISTINCT * FROM claims WHERE patient_id IS NOT NULL AND submitted IS NOT NULL),
gaps AS (SELECT *, submitted - lag(submitted) OVER (PARTITION BY patient_id ORDER BY submitted) AS gap FROM visits),
numbered AS (
  SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY submitted) AS episode FROM gaps)
SELECT patient_id, min(submitted) AS first_day, max(submitted) AS last_day, count(DISTINCT id) AS num_claims,
  count(DISTINCT hospital_id) AS num_hospitals, coalesce(sum(total), 0) AS total_claimed
FROM numbered GROUP BY patient_id, episode
