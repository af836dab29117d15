-- One row per stored row and NOT NULL column holding a NULL.
SELECT 'patients' AS table_name, 'first_name' AS column_name, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM patients WHERE first_name IS NULL
UNION ALL SELECT 'patients', 'last_name', id, NULL FROM patients WHERE last_name IS NULL
UNION ALL SELECT 'patients', 'gender', id, NULL FROM patients WHERE gender IS NULL
UNION ALL SELECT 'patients', 'age', id, NULL FROM patients WHERE age IS NULL
UNION ALL SELECT 'patients', 'country', id, NULL FROM patients WHERE country IS NULL
UNION ALL SELECT 'insurers', 'insurer_company', id, NULL FROM insurers WHERE insurer_company IS NULL
UNION ALL SELECT 'hospitals', 'hospital_name', id, NULL FROM hospitals WHERE hospital_name IS NULL
UNION ALL SELECT 'claims', 'submitted', id, NULL FROM claims WHERE submitted IS NULL
UNION ALL SELECT 'claims', 'total', id, NULL FROM claims WHERE total IS NULL
UNION ALL SELECT 'medical_services', 'service_type', id, NULL FROM medical_services WHERE service_type IS NULL
UNION ALL SELECT 'medical_services', 'price', id, NULL FROM medical_services WHERE price IS NULL
UNION ALL SELECT 'service_status', 'status', id, NULL FROM service_status WHERE status IS NULL
UNION ALL SELECT 'payments', 'covered_amount', id, NULL FROM payments WHERE covered_amount IS NULL
UNION ALL SELECT 'premiums', 'frequency', id, NULL FROM premiums WHERE frequency IS NULL
