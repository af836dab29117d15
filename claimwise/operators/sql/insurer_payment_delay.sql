WITH delays AS (
  SELECT DISTINCT p.id, c.insurer_id, c.responded, d.paid_on FROM payments p
  JOIN payment_dates d ON d.payment_id = p.id JOIN claims c ON c.id = p.claim_id)
SELECT i.id AS insurer_id, i.insurer_company, count(x.paid_on - x.responded) AS num_payments,
       avg(x.paid_on - x.responded) AS avg_days, max(x.paid_on - x.responded) AS max_days
FROM insurers i LEFT JOIN delays x ON x.insurer_id = i.id GROUP BY i.id, i.insurer_company
