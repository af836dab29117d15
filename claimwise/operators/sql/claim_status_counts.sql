-- Claims per overall status among claims answered in 2024.
SELECT overall_status, COUNT(*) AS num_claims FROM claims
WHERE strftime(responded, '%Y') = '2024' GROUP BY overall_status
