WITH history AS (
  SELECT medical_service_id AS sid, count(*) AS n, max(id) AS last FROM (SELECT DISTINCT * FROM service_status)
  WHERE medical_service_id IS NOT NULL GROUP BY sid HAVING count(*) > 1)
SELECT m.service_type, f.status AS final_status, count(*) AS num_services, CAST(sum(h.n) AS BIGINT) AS num_rows, avg(h.n) AS avg_rows
FROM history h JOIN (SELECT DISTINCT id, service_type FROM medical_services) m ON m.id = h.sid
JOIN (SELECT DISTINCT id, status FROM service_status) f ON f.id = h.last
GROUP BY ALL
