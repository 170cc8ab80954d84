-- Alert records of the "numbered_orders" that the including statement defines.
SELECT place,
       'alert_' || coalesce(orderid::VARCHAR, 'unknown') || '_' || floor(ordertime / 1000)::BIGINT AS alert_id,
       strftime(epoch_ms(ordertime), '%Y-%m-%dT%H:%M:%S.%g') AS "timestamp",
       orderid AS order_id, itemid AS item_id, amount, ordertime AS order_time,
       {city: coalesce(city, 'N/A'), state: coalesce(state, 'N/A'), zipcode: coalesce(zipcode, 0)} AS location,
       fraud_score, decision, reasons
FROM ${scored_orders}
WHERE decision <> 'APPROVE'
