-- The status record with the highest id per service, with the distinct record count.
WITH rows AS (SELECT DISTINCT * FROM service_status
              WHERE medical_service_id IS NOT NULL AND id IS NOT NULL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY medical_service_id ORDER BY id DESC) AS rn,
                  COUNT(*) OVER (PARTITION BY medical_service_id) AS num_rows FROM rows)
SELECT medical_service_id, id AS status_id, status, reason, num_rows FROM ranked WHERE rn = 1
