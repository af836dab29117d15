-- Distinct service_feed rows numbered after the largest service id, in arrival order.
SELECT feed_id,
       (SELECT COALESCE(MAX(id), 0) FROM medical_services)
       + ROW_NUMBER() OVER (ORDER BY received_at, feed_id) AS id
FROM (SELECT DISTINCT * FROM service_feed)
