SELECT user_id, date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS txn_count_1h, sum(amount)::DECIMAL(25, 2) AS total_amount_1h,
       count(DISTINCT merchant_id) AS unique_merchants_1h, count(DISTINCT ip_address) AS unique_ips_1h
FROM ${payments}
GROUP BY user_id, window_start
