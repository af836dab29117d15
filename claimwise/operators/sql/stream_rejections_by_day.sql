-- Distinct rejected status events per UTC event day and service type.
WITH e AS (SELECT DISTINCT * FROM status_feed WHERE status = 'rejected'),
s AS (SELECT DISTINCT id, service_type FROM medical_services)
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS event_date, s.service_type, COUNT(*) AS num_rejected
FROM e LEFT JOIN s ON e.medical_service_id = s.id
GROUP BY CAST(timezone('UTC', e.event_time) AS DATE), s.service_type
