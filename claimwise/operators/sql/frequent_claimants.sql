-- Patient ids with more than three claims rows.
SELECT patient_id, COUNT(*) AS num_claims FROM claims GROUP BY patient_id HAVING COUNT(*) > 3
