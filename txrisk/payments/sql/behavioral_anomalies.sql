SELECT transaction_id, user_id, amount, merchant_id, event_time, avg_amount, stddev_amount, amount_z_score,
       amount > 2 * max_amount AS is_amount_anomaly,
       NOT EXISTS (
           FROM ${payments} q
           WHERE q.user_id = p.user_id AND q.merchant_id = p.merchant_id
             AND p.epoch_second - q.epoch_second BETWEEN 1 AND 2592000
       ) AS is_new_merchant,
       'BEHAVIORAL_ANOMALY' AS alert_type
FROM ${payments} p
JOIN ${previous_baselines} USING (transaction_id)
WHERE is_amount_anomaly OR abs(round(amount_z_score, 6)) > 3
