-- Status rows replayed in id order: a claim's leading run of finished rows is approved and deleted.
WITH r AS (SELECT DISTINCT * FROM service_status WHERE id IS NOT NULL),
j AS (SELECT r.id, r.status, m.claim_id FROM r
      JOIN (SELECT DISTINCT id, claim_id FROM medical_services WHERE claim_id IS NOT NULL) m
        ON r.medical_service_id = m.id),
run AS (SELECT claim_id,
               SUM(CASE WHEN status = 'finished' THEN 0 ELSE 1 END)
                 OVER (PARTITION BY claim_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS unfinished_so_far
        FROM j)
SELECT claim_id, COUNT(*) FILTER (WHERE unfinished_so_far = 0) > 0 AS approved,
       COUNT(*) FILTER (WHERE unfinished_so_far > 0) AS kept_rows,
       COUNT(*) FILTER (WHERE unfinished_so_far = 0) AS deleted_rows
FROM run GROUP BY claim_id
