WITH people AS (SELECT id FROM patients WHERE first_name ILIKE 'ey%'),
forgotten_claims AS (
  SELECT id FROM claims WHERE patient_id IN (FROM people)
  UNION SELECT claim_id FROM claim_updates WHERE patient_id IN (FROM people)),
services AS (SELECT id FROM medical_services WHERE claim_id IN (FROM forgotten_claims)),
paid AS (SELECT id FROM payments WHERE claim_id IN (FROM forgotten_claims)),
judged AS (
  SELECT 'patients' AS table_name, coalesce(id IN (FROM people), false) AS gone FROM patients
  UNION ALL SELECT 'premiums' AS table_name, coalesce(patient_id IN (FROM people), false) AS gone FROM premiums
  UNION ALL SELECT 'claims' AS table_name, coalesce(id IN (FROM forgotten_claims), false) AS gone FROM claims
  UNION ALL SELECT 'claim_updates' AS table_name, coalesce(claim_id IN (FROM forgotten_claims), false) AS gone FROM claim_updates
  UNION ALL SELECT 'service_feed' AS table_name, coalesce(claim_id IN (FROM forgotten_claims), false) AS gone FROM service_feed
  UNION ALL SELECT 'medical_services' AS table_name, coalesce(id IN (FROM services), false) AS gone FROM medical_services
  UNION ALL SELECT 'service_status' AS table_name, coalesce(medical_service_id IN (FROM services), false) AS gone FROM service_status
  UNION ALL SELECT 'status_feed' AS table_name, coalesce(medical_service_id IN (FROM services), false) AS gone FROM status_feed
  UNION ALL SELECT 'payments' AS table_name, coalesce(id IN (FROM paid), false) AS gone FROM payments
  UNION ALL SELECT 'payment_dates' AS table_name, coalesce(payment_id IN (FROM paid), false) AS gone FROM payment_dates)
SELECT table_name, count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_left FROM judged GROUP BY table_name
