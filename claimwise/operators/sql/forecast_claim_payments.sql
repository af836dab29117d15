WITH stop AS (SELECT max(submitted) AS day FROM claims),
facts AS (
  SELECT date_trunc('quarter', s.submitted) AS quarter, p.covered_amount AS amount, d.paid_on, stop.day,
         greatest(datediff('quarter', s.submitted, d.paid_on), 0) AS age
  FROM (SELECT DISTINCT * FROM payments) p JOIN (SELECT DISTINCT * FROM payment_dates) d ON d.payment_id = p.id
  JOIN (SELECT id, min(submitted) AS submitted FROM claims GROUP BY id) s ON s.id = p.claim_id, stop
  WHERE p.covered_amount IS NOT NULL AND d.paid_on IS NOT NULL AND s.submitted <= stop.day),
quarters AS (
  SELECT quarter, datediff('quarter', quarter, any_value(day)) AS reached,
         coalesce(sum(amount) FILTER (paid_on <= day), 0) AS paid, coalesce(sum(amount) FILTER (paid_on > day), 0) AS later
  FROM facts GROUP BY quarter),
ages AS (SELECT unnest(range((SELECT max(reached) FROM quarters))) AS a),
cells AS (
  SELECT ages.a, q.quarter, coalesce(sum(f.amount) FILTER (f.age <= ages.a), 0) AS low, coalesce(sum(f.amount) FILTER (f.age <= ages.a + 1), 0) AS high
  FROM ages JOIN quarters q ON q.reached > ages.a LEFT JOIN facts f ON f.quarter = q.quarter AND f.paid_on <= f.day GROUP BY ALL),
growth AS (SELECT a, CASE WHEN sum(low) = 0 THEN 1 ELSE sum(high)::DOUBLE / sum(low)::DOUBLE END AS g FROM cells GROUP BY a)
SELECT quarter::DATE AS quarter, paid::DECIMAL(38,2) AS paid,
       paid::DOUBLE * coalesce((SELECT product(g) FROM growth WHERE a >= reached), 1) AS projected, later::DECIMAL(38,2) AS paid_later
FROM quarters
