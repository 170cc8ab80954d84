SELECT user_id, epoch_ms(month_number * 2592000000) AS window_start,
       epoch_ms((month_number + 1) * 2592000000) AS window_end, avg(amount) AS avg_amount,
       if(min(amount) = max(amount), 0, stddev_samp(amount)) AS stddev_amount, count(*) AS sample_size
FROM ${payments}
GROUP BY user_id, month_number
HAVING sample_size >= 10
