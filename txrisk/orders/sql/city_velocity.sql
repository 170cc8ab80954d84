SELECT city, state, count(*) AS order_count, sum(orderunits) AS total_spent,
       CASE WHEN order_count > 10 THEN 'VELOCITY FRAUD' WHEN order_count > 5 THEN 'SUSPICIOUS'
            ELSE 'NORMAL' END AS status,
       row_number() OVER (ORDER BY order_count DESC, city NULLS LAST, state NULLS LAST) AS "position"
FROM ${flat_orders}
GROUP BY city, state
HAVING order_count > 3
