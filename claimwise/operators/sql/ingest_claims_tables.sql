-- Distinct rows per table split into kept and quarantined by the schema's rules.
WITH d_patients AS (SELECT DISTINCT * FROM patients),
d_insurers AS (SELECT DISTINCT * FROM insurers),
d_hospitals AS (SELECT DISTINCT * FROM hospitals),
d_claims AS (SELECT DISTINCT * FROM claims),
d_medical_services AS (SELECT DISTINCT * FROM medical_services),
d_service_status AS (SELECT DISTINCT * FROM service_status),
d_payments AS (SELECT DISTINCT * FROM payments),
d_premiums AS (SELECT DISTINCT * FROM premiums),
v AS (
SELECT 'patients' AS table_name, CASE WHEN COALESCE(first_name IS NULL OR last_name IS NULL OR gender IS NULL OR age IS NULL OR country IS NULL OR (gender IS NOT NULL AND gender NOT IN ('F', 'M')) OR id IS NULL OR id IN (SELECT id FROM d_patients WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_patients
UNION ALL
SELECT 'insurers' AS table_name, CASE WHEN COALESCE(insurer_company IS NULL OR id IS NULL OR id IN (SELECT id FROM d_insurers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_insurers
UNION ALL
SELECT 'hospitals' AS table_name, CASE WHEN COALESCE(hospital_name IS NULL OR id IS NULL OR id IN (SELECT id FROM d_hospitals WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) OR hospital_name IN (SELECT hospital_name FROM d_hospitals WHERE hospital_name IS NOT NULL GROUP BY hospital_name HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_hospitals
UNION ALL
SELECT 'claims' AS table_name, CASE WHEN COALESCE(submitted IS NULL OR total IS NULL OR (overall_status IS NOT NULL AND overall_status NOT IN ('partially approved', 'rejected', 'approved')) OR id IS NULL OR id IN (SELECT id FROM d_claims WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_claims
UNION ALL
SELECT 'medical_services' AS table_name, CASE WHEN COALESCE(service_type IS NULL OR price IS NULL OR id IS NULL OR id IN (SELECT id FROM d_medical_services WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_medical_services
UNION ALL
SELECT 'service_status' AS table_name, CASE WHEN COALESCE(status IS NULL OR (status IS NOT NULL AND status NOT IN ('pending', 'progress', 'rejected', 'finished')) OR id IS NULL OR id IN (SELECT id FROM d_service_status WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_service_status
UNION ALL
SELECT 'payments' AS table_name, CASE WHEN COALESCE(covered_amount IS NULL OR id IS NULL OR id IN (SELECT id FROM d_payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_payments
UNION ALL
SELECT 'premiums' AS table_name, CASE WHEN COALESCE(frequency IS NULL OR (frequency IS NOT NULL AND frequency NOT IN ('yearly', 'monthly')) OR id IS NULL OR id IN (SELECT id FROM d_premiums WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), FALSE) THEN 'quarantined' ELSE 'kept' END AS outcome FROM d_premiums)
SELECT table_name, outcome, COUNT(*) AS num_rows FROM v GROUP BY table_name, outcome
