-- The (gender, country) pair with the most distinct claimants.
SELECT COUNT(DISTINCT p.id) AS num_patient, p.gender, p.country
FROM patients p JOIN claims c ON p.id = c.patient_id
GROUP BY p.country, p.gender
ORDER BY num_patient DESC, p.country ASC NULLS FIRST, p.gender ASC NULLS FIRST
LIMIT 1
