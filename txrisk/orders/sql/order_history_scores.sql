WITH numbered_orders AS (SELECT *, log_offset AS place FROM ${flat_orders})
SELECT log_offset, orderid, ordertime, user_key, amount, recent_count, recent_total, fraud_score, decision, reasons
FROM ${scored_orders}
