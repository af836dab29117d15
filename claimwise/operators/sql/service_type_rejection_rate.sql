-- Service types by the share of status records that are rejections, top three with ties.
WITH counted AS (
  SELECT m.service_type, SUM(CASE WHEN s.status = 'rejected' THEN 1 ELSE 0 END) AS num_rejected,
         COUNT(*) AS num_status
  FROM medical_services m JOIN service_status s ON m.id = s.medical_service_id
  GROUP BY m.service_type),
ranked AS (
  SELECT *, num_rejected * 1.0 / num_status AS rejection_rate FROM counted),
final AS (SELECT *, RANK() OVER (ORDER BY rejection_rate DESC) AS rnk FROM ranked)
SELECT service_type, CAST(num_rejected AS BIGINT) AS num_rejected,
       CAST(num_status AS BIGINT) AS num_status, CAST(rejection_rate AS DOUBLE) AS rejection_rate,
       CAST(rnk AS BIGINT) AS rnk
FROM final WHERE rnk <= 3 ORDER BY rejection_rate DESC
