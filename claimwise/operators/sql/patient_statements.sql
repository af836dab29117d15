WITH entries AS (
  SELECT patient_id, submitted AS entry_date, 'claim' AS kind, id AS ref_id, total AS amount FROM claims
  UNION
  SELECT c.patient_id, d.paid_on, 'payment', p.id, -p.covered_amount
  FROM payments p JOIN claims c ON c.id = p.claim_id LEFT JOIN payment_dates d ON d.payment_id = p.id)
SELECT patient_id, row_number() OVER w AS entry_no, entry_date, kind, ref_id, amount, sum(amount) OVER w AS balance
FROM entries WHERE patient_id IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY entry_date NULLS LAST, kind, ref_id, amount ROWS UNBOUNDED PRECEDING)
