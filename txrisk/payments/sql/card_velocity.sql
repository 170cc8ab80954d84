SELECT card_last_four, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, count(DISTINCT user_id) AS unique_users,
       count(*) AS txn_count, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM ${payments}
WHERE card_last_four IS NOT NULL
GROUP BY card_last_four, window_start
