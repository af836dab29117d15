WITH services AS (SELECT DISTINCT * FROM medical_services),
usual AS (SELECT service_type, quantile_disc(price, 0.5) AS usual_price FROM services WHERE price > 0 GROUP BY service_type)
SELECT s.id AS service_id, claim_id, s.service_type, price, usual_price
FROM services s JOIN usual u ON s.service_type IS NOT DISTINCT FROM u.service_type WHERE price > 10 * usual_price
