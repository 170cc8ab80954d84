WITH links AS (
    SELECT 'device' AS link_type, device_id AS link_value, * FROM ${payments} WHERE device_id IS NOT NULL
    UNION ALL
    SELECT 'ip', ip_address, * FROM ${payments}
)
SELECT link_type, link_value, date_trunc('hour', event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS unique_users,
       list_sort(list(DISTINCT user_id)) AS user_list, count(*) AS total_transactions,
       sum(amount)::DECIMAL(25, 2) AS total_amount, min(event_time) AS first_seen, max(event_time) AS last_seen,
       'FRAUD_RING' AS pattern_type
FROM links
GROUP BY link_type, link_value, window_start
HAVING unique_users >= 3
