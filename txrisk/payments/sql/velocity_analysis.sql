-- Every payment is paired with all of its user's payments of the last day.
WITH pairs AS (
    SELECT p.transaction_id, p.user_id, p.amount, p.event_time, p.epoch_second - q.epoch_second AS age,
           q.amount AS paid, q.merchant_id, q.ip_address
    FROM ${payments} p
    JOIN ${payments} q ON q.user_id = p.user_id AND q.epoch_second BETWEEN p.epoch_second - 86400 AND p.epoch_second
)
SELECT transaction_id, user_id, amount, event_time,
       count(*) FILTER (age <= 60) AS txn_count_1m,
       (sum(paid) FILTER (age <= 60))::DECIMAL(25, 2) AS total_amount_1m,
       count(*) FILTER (age <= 300) AS txn_count_5m,
       (sum(paid) FILTER (age <= 300))::DECIMAL(25, 2) AS total_amount_5m,
       count(DISTINCT merchant_id) FILTER (age <= 300) AS unique_merchants_5m,
       count(*) FILTER (age <= 3600) AS txn_count_1h,
       (sum(paid) FILTER (age <= 3600))::DECIMAL(25, 2) AS total_amount_1h,
       count(DISTINCT merchant_id) FILTER (age <= 3600) AS unique_merchants_1h,
       count(DISTINCT ip_address) FILTER (age <= 3600) AS unique_ips_1h,
       count(*) AS txn_count_24h,
       sum(paid)::DECIMAL(25, 2) AS total_amount_24h
FROM pairs
GROUP BY ALL
