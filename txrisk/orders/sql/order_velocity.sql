SELECT city, state, zipcode, time_bucket(INTERVAL 5 MINUTE, epoch_ms(ordertime)) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS order_count, sum(orderunits) AS total_amount,
       max(orderunits) AS max_order
FROM ${flat_orders}
WHERE ordertime IS NOT NULL
GROUP BY city, state, zipcode, window_start
