-- Non-NULL foreign key values with no parent row.
SELECT 'claims' AS table_name, 'patient_id' AS column_name, id AS row_id, CAST(patient_id AS VARCHAR) AS value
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
FROM premiums WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.id = premiums.patient_id)
