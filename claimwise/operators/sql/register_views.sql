-- The twelve names registered for SQL and their kinds.
SELECT * FROM (VALUES
  ('patients', 'table'),
  ('insurers', 'table'),
  ('hospitals', 'table'),
  ('claims', 'table'),
  ('medical_services', 'table'),
  ('service_status', 'table'),
  ('payments', 'table'),
  ('premiums', 'table'),
  ('out_of_pocket', 'view'),
  ('partially_covered', 'view'),
  ('per_service', 'view'),
  ('patient_claims_summary', 'view')) AS r(name, kind)
