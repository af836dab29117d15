-- Claims whose services' latest status records are all exactly 'finished'.
WITH latest AS (
  SELECT medical_service_id, arg_max(status, id) AS status FROM service_status
  WHERE medical_service_id IS NOT NULL AND id IS NOT NULL GROUP BY medical_service_id),
services AS (SELECT DISTINCT id, claim_id FROM medical_services WHERE claim_id IS NOT NULL)
SELECT sv.claim_id, COUNT(*) AS num_services
FROM latest l JOIN services sv ON l.medical_service_id = sv.id
GROUP BY sv.claim_id
HAVING bool_and(COALESCE(l.status = 'finished', FALSE))
