SELECT state, count(*) AS total_orders, avg(orderunits) AS avg_order_value, max(orderunits) AS max_order_value,
       sum(orderunits) AS total_revenue, row_number() OVER (ORDER BY total_orders DESC, state NULLS LAST) AS "position"
FROM ${flat_orders}
GROUP BY state
