-- Per hospitals row: claims, amount billed, mean response days, rejected status records.
WITH m AS (
  SELECT hospital_id, COUNT(*) AS n, SUM(total) AS billed, AVG(responded - submitted) AS avg_days
  FROM claims GROUP BY hospital_id),
rej AS (
  SELECT h.hid, COUNT(*) AS r
  FROM (SELECT DISTINCT * FROM service_status WHERE status = 'rejected') s
  JOIN (SELECT DISTINCT id, claim_id FROM medical_services) sv ON s.medical_service_id = sv.id
  JOIN (SELECT DISTINCT id AS cid, hospital_id AS hid FROM claims) h ON sv.claim_id = h.cid
  GROUP BY h.hid)
SELECT h.id AS hospital_id, h.hospital_name, COALESCE(m.n, 0) AS num_claims,
       CAST(COALESCE(m.billed, 0) AS DECIMAL(38,2)) AS total_billed,
       CAST(m.avg_days AS DOUBLE) AS avg_response_days, COALESCE(rej.r, 0) AS num_rejected_status
FROM hospitals h LEFT JOIN m ON m.hospital_id = h.id LEFT JOIN rej ON rej.hid = h.id
