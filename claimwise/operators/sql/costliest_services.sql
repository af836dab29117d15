-- All service types by mean price rounded half away from zero to cents, ranked.
WITH sums AS (
  SELECT service_type, CAST(SUM(price) * 100 AS HUGEINT) AS cents, COUNT(price) AS n
  FROM medical_services GROUP BY service_type),
means AS (
  SELECT service_type,
         CASE WHEN n = 0 THEN NULL
              ELSE (sign(cents) * ((2 * abs(cents) + n) // (2 * n))) / 100.0 END AS avg_price
  FROM sums)
SELECT service_type, CAST(avg_price AS DOUBLE) AS avg_price,
       CAST(RANK() OVER (ORDER BY avg_price DESC NULLS LAST) AS BIGINT) AS rnk
FROM means ORDER BY avg_price DESC NULLS LAST
