WITH providers AS (
  SELECT 'hospitals' AS table_name, id, lower(trim(hospital_name, E' \t\r\n')) AS name FROM hospitals
  UNION ALL SELECT 'insurers', id, lower(trim(insurer_company, E' \t\r\n')) FROM insurers),
merged AS (SELECT table_name, id AS old_id, min(id) OVER (PARTITION BY table_name, name) AS new_id FROM providers)
SELECT table_name, old_id, new_id, CASE table_name
  WHEN 'hospitals' THEN (SELECT count(*) FROM claims WHERE hospital_id = old_id)
  ELSE (SELECT count(*) FROM claims WHERE insurer_id = old_id) END AS num_claims
FROM merged WHERE old_id <> new_id
