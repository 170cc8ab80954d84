WITH sampled AS (
    SELECT *, count(*) OVER so_far AS size, avg(amount) OVER so_far AS avg_amount,
           stddev_samp(amount) OVER so_far AS stddev_amount
    FROM ${payments}
    WINDOW so_far AS (PARTITION BY user_id, month_number ORDER BY created_at, transaction_id)
    QUALIFY size >= 10 AND min(amount) OVER so_far < max(amount) OVER so_far
)
SELECT transaction_id, user_id, amount, avg_amount, stddev_amount, (amount - avg_amount) / stddev_amount AS z_score,
       'AMOUNT_ANOMALY' AS alert_type, if(abs(round(z_score, 6)) > 4, 'CRITICAL', 'HIGH') AS severity, created_at
FROM sampled
WHERE abs(round(z_score, 6)) > 3
