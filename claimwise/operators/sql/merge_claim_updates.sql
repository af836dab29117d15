-- claims after merging the latest change per claim id (ties to the higher feed id).
WITH u AS (SELECT DISTINCT * FROM claim_updates),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id
                                                  ORDER BY updated_at DESC, feed_id DESC) AS rn FROM u)
      WHERE rn = 1)
SELECT c.id, c.patient_id, c.insurer_id, c.hospital_id, c.submitted, c.responded, c.overall_status, c.total
FROM claims c WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.claim_id = c.id)
UNION ALL
SELECT claim_id, patient_id, insurer_id, hospital_id, submitted, responded, overall_status, total
FROM w WHERE op = 'upsert'
