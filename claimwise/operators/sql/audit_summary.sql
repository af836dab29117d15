-- Violations of the five audits counted per audit, table and column.
WITH v AS (
  SELECT 'not_null' AS audit, * FROM (SELECT 'patients' AS table_name, 'first_name' AS column_name, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM patients WHERE first_name IS NULL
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
UNION ALL SELECT 'premiums', 'frequency', id, NULL FROM premiums WHERE frequency IS NULL)
  UNION ALL SELECT 'domain', * FROM (SELECT 'patients' AS table_name, 'gender' AS column_name, id AS row_id, gender AS value
FROM patients WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL SELECT 'claims', 'overall_status', id, overall_status FROM claims
WHERE overall_status IS NOT NULL AND overall_status NOT IN ('partially approved', 'rejected', 'approved')
UNION ALL SELECT 'service_status', 'status', id, status FROM service_status
WHERE status IS NOT NULL AND status NOT IN ('pending', 'progress', 'rejected', 'finished')
UNION ALL SELECT 'premiums', 'frequency', id, frequency FROM premiums
WHERE frequency IS NOT NULL AND frequency NOT IN ('yearly', 'monthly'))
  UNION ALL SELECT 'primary_key', * FROM (SELECT 'patients' AS table_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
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
FROM premiums WHERE id IS NULL OR id IN (SELECT id FROM premiums WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'unique', * FROM (SELECT 'hospitals' AS table_name, 'hospital_name' AS column_name, id AS row_id, hospital_name AS value
FROM hospitals WHERE hospital_name IN (SELECT hospital_name FROM hospitals WHERE hospital_name IS NOT NULL
  GROUP BY hospital_name HAVING COUNT(*) > 1))
  UNION ALL SELECT 'foreign_key', * FROM (SELECT 'claims' AS table_name, 'patient_id' AS column_name, id AS row_id, CAST(patient_id AS VARCHAR) AS value
FROM claims WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.id = claims.patient_id)
UNION ALL
SELECT 'claims' AS table_name, 'insurer_id' AS column_name, id AS row_id, CAST(insurer_id AS VARCHAR) AS value
FROM claims WHERE insurer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM insurers WHERE insurers.id = claims.insurer_id)
UNION ALL
SELECT 'claims' AS table_name, 'hospital_id' AS column_name, id AS row_id, CAST(hospital_id AS VARCHAR) AS value
FROM claims WHERE hospital_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospitals WHERE hospitals.id = claims.hospital_id)
UNION ALL
SELECT 'medical_services' AS table_name, 'claim_id' AS column_name, id AS row_id, CAST(claim_id AS VARCHAR) AS value
FROM medical_services WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims WHERE claims.id = medical_services.claim_id)
UNION ALL
SELECT 'service_status' AS table_name, 'medical_service_id' AS column_name, id AS row_id, CAST(medical_service_id AS VARCHAR) AS value
FROM service_status WHERE medical_service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medical_services WHERE medical_services.id = service_status.medical_service_id)
UNION ALL
SELECT 'payments' AS table_name, 'claim_id' AS column_name, id AS row_id, CAST(claim_id AS VARCHAR) AS value
FROM payments WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims WHERE claims.id = payments.claim_id)
UNION ALL
SELECT 'premiums' AS table_name, 'patient_id' AS column_name, id AS row_id, CAST(patient_id AS VARCHAR) AS value
FROM premiums WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.id = premiums.patient_id)))
SELECT audit, table_name, column_name, COUNT(*) AS num_violations FROM v GROUP BY audit, table_name, column_name
