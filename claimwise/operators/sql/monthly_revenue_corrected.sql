-- Claim totals by month of submission, all years merged.
SELECT CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue, strftime(submitted, '%m') AS the_month
FROM claims GROUP BY strftime(submitted, '%m')
