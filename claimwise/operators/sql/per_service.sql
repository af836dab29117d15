-- One row per pairing of a service and one of its status records.
SELECT m.claim_id, m.service_type, s.status
FROM medical_services m JOIN service_status s ON m.id = s.medical_service_id
