-- Accepted feed services with new service ids and the ids of their pending rows.
WITH f AS (SELECT DISTINCT * FROM service_feed WHERE service_type IS NOT NULL AND price IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY received_at, feed_id) AS k FROM f)
SELECT (SELECT COALESCE(MAX(id), 0) FROM medical_services) + k AS id, feed_id, claim_id, service_type, price,
       (SELECT COALESCE(MAX(id), 0) FROM service_status) + k AS status_id
FROM n
