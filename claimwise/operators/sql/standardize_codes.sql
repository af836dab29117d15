WITH lists(t, c, v) AS (VALUES
  ('patients', 'gender', 'F'), ('patients', 'gender', 'M'), ('premiums', 'frequency', 'yearly'), ('premiums', 'frequency', 'monthly'),
  ('claims', 'overall_status', 'approved'), ('claims', 'overall_status', 'partially approved'), ('claims', 'overall_status', 'rejected'),
  ('service_status', 'status', 'pending'), ('service_status', 'status', 'progress'), ('service_status', 'status', 'rejected'), ('service_status', 'status', 'finished')),
stored(t, c, v) AS (
  SELECT 'patients', 'gender', gender FROM patients UNION ALL SELECT 'claims', 'overall_status', overall_status FROM claims
  UNION ALL SELECT 'service_status', 'status', status FROM service_status UNION ALL SELECT 'premiums', 'frequency', frequency FROM premiums)
SELECT s.t AS table_name, s.c AS column_name, s.v AS old_value,
       (SELECT max(l.v) FROM lists l WHERE l.t = s.t AND l.c = s.c AND l.v ILIKE replace(trim(s.v, E' \t\r\n'), '_', ' ')) AS new_value,
       count(*) AS num_rows
FROM stored s WHERE s.v IS NOT NULL AND (s.t, s.c, s.v) NOT IN (SELECT (t, c, v) FROM lists) GROUP BY ALL
