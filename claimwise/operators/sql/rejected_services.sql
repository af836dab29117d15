-- Every rejected status record with its service and reason.
SELECT m.id AS service_id, m.service_type, s.reason
FROM medical_services m JOIN service_status s ON m.id = s.medical_service_id
WHERE s.status = 'rejected'
