SELECT log_offset, orderid, orderunits, if(orderunits > 0.5, 'BLOCK', 'REVIEW') AS decision
FROM order_events
WHERE orderunits > 0.3
