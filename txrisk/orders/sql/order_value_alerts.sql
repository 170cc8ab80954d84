SELECT log_offset, 'alert_' || orderid || '_' || floor(ordertime / 1000)::BIGINT AS alert_id,
       epoch_ms(ordertime) AS alert_timestamp, orderid, itemid, orderunits AS amount, city, state, zipcode,
       fraud_score, decision, reason
FROM ${flat_orders}
JOIN (VALUES (true, 80, 'BLOCK', 'High order value detected'),
     (false, 50, 'REVIEW', 'Medium-high order value detected'))
     tiers (top, fraud_score, decision, reason) ON top = (orderunits > 500)
WHERE orderunits > 200
