-- Volume per minute of the "counted_payments" that the including statement defines.
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS transactions_processed,
       count(DISTINCT user_id) AS unique_users, sum(amount)::DECIMAL(25, 2) AS total_amount,
       avg(amount) AS avg_amount, max(amount) AS max_amount
FROM counted_payments
GROUP BY window_start
