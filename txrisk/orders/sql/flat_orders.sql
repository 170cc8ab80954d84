SELECT log_offset, orderid, ordertime, itemid, orderunits, address.city, address.state, address.zipcode
FROM order_events
