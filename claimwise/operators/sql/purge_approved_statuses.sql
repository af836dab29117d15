-- Status rows deleted because the latest change upserts an existing claim as 'approved'.
WITH u AS (SELECT DISTINCT * FROM claim_updates),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id
                                                  ORDER BY updated_at DESC, feed_id DESC) AS rn FROM u)
      WHERE rn = 1),
upd AS (SELECT claim_id FROM w WHERE op = 'upsert' AND overall_status = 'approved'
        AND claim_id IN (SELECT id FROM claims WHERE id IS NOT NULL)),
svc AS (SELECT DISTINCT id, claim_id FROM medical_services WHERE claim_id IN (SELECT claim_id FROM upd))
SELECT s.id, s.medical_service_id, s.status, s.reason, svc.claim_id
FROM service_status s JOIN svc ON s.medical_service_id = svc.id
