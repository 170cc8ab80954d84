SELECT decision, count(*) AS alert_count, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM ${order_value_alerts}
GROUP BY decision
