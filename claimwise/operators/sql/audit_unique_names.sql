-- Hospitals whose exact name is shared with another hospital row.
SELECT 'hospitals' AS table_name, 'hospital_name' AS column_name, id AS row_id, hospital_name AS value
FROM hospitals WHERE hospital_name IN (SELECT hospital_name FROM hospitals WHERE hospital_name IS NOT NULL
  GROUP BY hospital_name HAVING COUNT(*) > 1)
