-- Patients with more than two rejected claims, counting every pairing.
SELECT p.id AS patient_id, p.first_name, p.last_name, COUNT(*) AS num_rejected
FROM patients p JOIN claims c ON p.id = c.patient_id
WHERE c.overall_status = 'rejected'
GROUP BY p.id, p.first_name, p.last_name
HAVING COUNT(*) > 2
