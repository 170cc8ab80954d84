SELECT log_offset, orderid, round(orderunits::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS amount, city, state,
       if(orderunits > 0.5, 50, 0) + if(orderunits > 0.3, 30, 0) + if(city[:4] = 'City' AND city[6] = '1', 20, 0)
           AS fraud_score,
       CASE WHEN orderunits > 0.5 THEN 'BLOCK' WHEN orderunits > 0.3 THEN 'REVIEW' ELSE 'APPROVE' END AS decision
FROM ${flat_orders}
