-- Rows stored per table.
SELECT 'patients' AS table_name, COUNT(*) AS num_rows FROM patients
UNION ALL
SELECT 'insurers' AS table_name, COUNT(*) AS num_rows FROM insurers
UNION ALL
SELECT 'hospitals' AS table_name, COUNT(*) AS num_rows FROM hospitals
UNION ALL
SELECT 'claims' AS table_name, COUNT(*) AS num_rows FROM claims
UNION ALL
SELECT 'medical_services' AS table_name, COUNT(*) AS num_rows FROM medical_services
UNION ALL
SELECT 'service_status' AS table_name, COUNT(*) AS num_rows FROM service_status
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS num_rows FROM payments
UNION ALL
SELECT 'premiums' AS table_name, COUNT(*) AS num_rows FROM premiums
