-- Rows stored and distinct rows per table.
SELECT 'patients' AS table_name, (SELECT COUNT(*) FROM patients) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patients)) AS rows_out
UNION ALL
SELECT 'insurers' AS table_name, (SELECT COUNT(*) FROM insurers) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM insurers)) AS rows_out
UNION ALL
SELECT 'hospitals' AS table_name, (SELECT COUNT(*) FROM hospitals) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM hospitals)) AS rows_out
UNION ALL
SELECT 'claims' AS table_name, (SELECT COUNT(*) FROM claims) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claims)) AS rows_out
UNION ALL
SELECT 'medical_services' AS table_name, (SELECT COUNT(*) FROM medical_services) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM medical_services)) AS rows_out
UNION ALL
SELECT 'service_status' AS table_name, (SELECT COUNT(*) FROM service_status) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_status)) AS rows_out
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS rows_out
UNION ALL
SELECT 'premiums' AS table_name, (SELECT COUNT(*) FROM premiums) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM premiums)) AS rows_out
