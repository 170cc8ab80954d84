-- Without the reason, whose last digit can depend on the order of a floating-point sum.
SELECT 'velocity_' || city || '_' || epoch(window_end)::BIGINT AS alert_id, window_end AS alert_timestamp,
       0::BIGINT AS orderid, 'MULTIPLE_ORDERS' AS itemid, total_amount AS amount, city, state, zipcode,
       if(order_count > 10, 90, 60) AS fraud_score, if(order_count > 10, 'BLOCK', 'REVIEW') AS decision,
       order_count, max_order
FROM ${order_velocity}
WHERE order_count > 5
