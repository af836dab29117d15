-- Claims approved by the status feed applied in arrival order, with the status rows removed.
WITH f AS (SELECT DISTINCT * FROM status_feed WHERE status IS NOT NULL),
svc AS (SELECT DISTINCT id, claim_id FROM medical_services WHERE claim_id IS NOT NULL),
nf AS (SELECT f.*, svc.claim_id FROM f JOIN svc ON f.medical_service_id = svc.id
       WHERE svc.claim_id IN (SELECT id FROM claims WHERE id IS NOT NULL)),
ordered AS (
  SELECT claim_id, status,
         ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY received_at, feed_id) AS pos,
         SUM(CASE WHEN status = 'finished' THEN 0 ELSE 1 END)
           OVER (PARTITION BY claim_id ORDER BY received_at, feed_id ROWS UNBOUNDED PRECEDING) AS unfinished
  FROM nf),
per AS (SELECT claim_id, BOOL_OR(pos = 1 AND status = 'finished') AS first_finished,
               COUNT(*) FILTER (WHERE unfinished = 0) AS lead
        FROM ordered GROUP BY claim_id),
ex AS (SELECT svc.claim_id, COUNT(*) AS n, BOOL_OR(s.status IS DISTINCT FROM 'finished') AS blocked
       FROM service_status s JOIN svc ON s.medical_service_id = svc.id GROUP BY svc.claim_id)
SELECT per.claim_id, COALESCE(ex.n, 0) + per.lead AS removed_rows
FROM per LEFT JOIN ex ON ex.claim_id = per.claim_id
WHERE per.first_finished AND NOT COALESCE(ex.blocked, FALSE)
