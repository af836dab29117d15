-- Claims per hospital name, zero for hospitals without claims.
SELECT h.hospital_name, COUNT(c.hospital_id) AS num_claims
FROM hospitals h LEFT JOIN claims c ON h.id = c.hospital_id
GROUP BY h.hospital_name ORDER BY num_claims DESC
