SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS txn_count_5m,
       sum(amount)::DECIMAL(25, 2) AS total_amount_5m, list_sort(list(merchant_id)) AS merchants_5m
FROM ${payments}
GROUP BY user_id, window_start
