SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT merchant_id) AS unique_merchants,
       count(*) AS txn_count, list_sort(list(DISTINCT merchant_id)) AS merchant_list,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ${payments}
GROUP BY user_id, window_start
HAVING unique_merchants >= 5
