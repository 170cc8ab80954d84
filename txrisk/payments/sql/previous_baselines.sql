-- Each payment against its user's 30-day window before its own.
SELECT transaction_id, avg_amount, stddev_amount, max_amount,
       if(stddev_amount > 0, (amount - avg_amount) / stddev_amount, 0) AS amount_z_score
FROM ${payments} p
LEFT JOIN ${behavior_baseline} b ON b.user_id = p.user_id AND epoch_ms(window_end) = month_number * 2592000000
