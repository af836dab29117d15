WITH changes AS (
  SELECT DISTINCT claim_id, updated_at, feed_id, op, overall_status FROM claim_updates u
  WHERE feed_id = (SELECT max(feed_id) FROM claim_updates w WHERE w.claim_id = u.claim_id AND w.updated_at = u.updated_at)),
versions AS (
  SELECT id AS claim_id, min(overall_status) AS status, CAST(NULL AS TIMESTAMP) AS moment, false AS gone FROM claims GROUP BY id
  UNION ALL SELECT claim_id, CASE WHEN op = 'upsert' THEN overall_status END, updated_at, op = 'delete' FROM changes),
numbered AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY moment NULLS FIRST) AS n FROM versions),
runs AS (
  SELECT a.*, sum(CASE WHEN b.n IS NULL OR a.gone OR b.gone OR a.status IS DISTINCT FROM b.status THEN 1 ELSE 0 END)
                OVER (PARTITION BY a.claim_id ORDER BY a.n) AS run
  FROM numbered a LEFT JOIN numbered b ON b.claim_id = a.claim_id AND b.n = a.n - 1),
periods AS (SELECT claim_id, run, any_value(status) AS status, bool_or(gone) AS gone, min(n) AS first, max(n) AS last FROM runs GROUP BY claim_id, run)
SELECT p.claim_id, p.status AS overall_status, f.moment AS valid_from, l.moment AS valid_to
FROM periods p JOIN numbered f ON f.claim_id = p.claim_id AND f.n = p.first
LEFT JOIN numbered l ON l.claim_id = p.claim_id AND l.n = p.last + 1
WHERE NOT p.gone
