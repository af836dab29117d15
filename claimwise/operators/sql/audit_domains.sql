-- Non-NULL values outside the four allowed-value lists, compared exactly.
SELECT 'patients' AS table_name, 'gender' AS column_name, id AS row_id, gender AS value
FROM patients WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL SELECT 'claims', 'overall_status', id, overall_status FROM claims
WHERE overall_status IS NOT NULL AND overall_status NOT IN ('partially approved', 'rejected', 'approved')
UNION ALL SELECT 'service_status', 'status', id, status FROM service_status
WHERE status IS NOT NULL AND status NOT IN ('pending', 'progress', 'rejected', 'finished')
UNION ALL SELECT 'premiums', 'frequency', id, frequency FROM premiums
WHERE frequency IS NOT NULL AND frequency NOT IN ('yearly', 'monthly')
