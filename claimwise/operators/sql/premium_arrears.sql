-- Patients with an unpaid premium and at least one open claim.
WITH unpaid AS (SELECT patient_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM premiums)
                WHERE amount IS NULL AND patient_id IS NOT NULL GROUP BY patient_id),
open AS (SELECT patient_id, COUNT(*) AS n, SUM(total) AS amount FROM (SELECT DISTINCT * FROM claims)
         WHERE responded IS NULL AND patient_id IS NOT NULL GROUP BY patient_id)
SELECT u.patient_id, u.n AS num_unpaid, o.n AS num_open_claims, CAST(o.amount AS DECIMAL(38,2)) AS open_amount
FROM unpaid u JOIN open o ON u.patient_id = o.patient_id
