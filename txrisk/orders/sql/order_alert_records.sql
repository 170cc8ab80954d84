WITH numbered_orders AS (SELECT *, log_offset AS place FROM ${flat_orders})
SELECT * RENAME (place AS log_offset) FROM ${held_order_records}
