-- service_status after marking every record of service 533 finished.
SELECT id, medical_service_id,
       CASE WHEN medical_service_id = 533 THEN 'finished' ELSE status END AS status, reason
FROM service_status
