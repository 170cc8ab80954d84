SELECT user_id, epoch_ms(month_number * 2592000000) AS window_start,
       epoch_ms((month_number + 1) * 2592000000) AS window_end, avg(amount) AS avg_amount,
       if(min(amount) = max(amount), 0, stddev_pop(amount)) AS stddev_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, count(*) AS total_transactions,
       count(DISTINCT hour(event_time)) AS active_hours, count(DISTINCT dayofweek(event_time)) AS active_days_of_week,
       count(DISTINCT merchant_id) AS unique_merchants, count(DISTINCT payment_method) AS unique_payment_methods,
       count(DISTINCT round(TRY_CAST(latitude::VARCHAR AS DECIMAL(38, 25)), 1) || ' '
                   || round(TRY_CAST(longitude::VARCHAR AS DECIMAL(38, 25)), 1)) AS unique_locations
FROM ${payments}
GROUP BY user_id, month_number
