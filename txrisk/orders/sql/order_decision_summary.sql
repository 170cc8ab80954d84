-- Shares in whole tenths of a percent, halves up.
SELECT count(*) AS total_orders, count(*) FILTER (decision = 'BLOCK') AS blocked,
       count(*) FILTER (decision = 'REVIEW') AS review, count(*) FILTER (decision = 'APPROVE') AS approved,
       (2000 * blocked + total_orders) // nullif(2 * total_orders, 0) / 10 AS blocked_pct,
       (2000 * review + total_orders) // nullif(2 * total_orders, 0) / 10 AS review_pct,
       (2000 * approved + total_orders) // nullif(2 * total_orders, 0) / 10 AS approved_pct,
       blocked + review AS alerts_sent
FROM ${order_history_scores}
