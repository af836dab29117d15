-- Rows whose id is NULL or shared with another row of its table.
SELECT 'patients' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM patients WHERE id IS NULL OR id IN (SELECT id FROM patients WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'insurers' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM insurers WHERE id IS NULL OR id IN (SELECT id FROM insurers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hospitals' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM hospitals WHERE id IS NULL OR id IN (SELECT id FROM hospitals WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'claims' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM claims WHERE id IS NULL OR id IN (SELECT id FROM claims WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'medical_services' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM medical_services WHERE id IS NULL OR id IN (SELECT id FROM medical_services WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'service_status' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM service_status WHERE id IS NULL OR id IN (SELECT id FROM service_status WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM payments WHERE id IS NULL OR id IN (SELECT id FROM payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'premiums' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM premiums WHERE id IS NULL OR id IN (SELECT id FROM premiums WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
