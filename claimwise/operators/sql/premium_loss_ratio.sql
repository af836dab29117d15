-- Monthly premium rows exceeded by the patient's September claims, with the loss ratio.
WITH sums AS (
  SELECT patient_id, SUM(total) AS sum_claims FROM claims
  WHERE month(submitted) = 9 GROUP BY patient_id),
joined AS (
  SELECT p.patient_id, p.amount, p.frequency, s.sum_claims,
         CAST(s.sum_claims * 100 AS HUGEINT) AS a, CAST(p.amount * 100 AS HUGEINT) AS b
  FROM premiums p JOIN sums s ON p.patient_id = s.patient_id
  WHERE p.frequency = 'monthly' AND s.sum_claims > p.amount)
SELECT patient_id, amount, frequency, CAST(sum_claims AS DECIMAL(38,2)) AS sum_claims,
       CASE WHEN b = 0 THEN NULL
            ELSE (sign(a) * sign(b) * ((2 * 100 * abs(a) + abs(b)) // (2 * abs(b)))) / 100.0
       END AS loss_ratio
FROM joined
