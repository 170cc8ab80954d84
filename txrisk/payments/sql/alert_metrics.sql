SELECT date_trunc('minute', alert_timestamp) AS window_start, count(*) AS total_alerts,
       count(DISTINCT user_id) AS unique_users_flagged,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (severity = 'HIGH') AS high_alerts,
       count(*) FILTER (severity = 'MEDIUM') AS medium_alerts,
       avg(fraud_score) AS avg_fraud_score
FROM ${comprehensive_alerts}
GROUP BY window_start
