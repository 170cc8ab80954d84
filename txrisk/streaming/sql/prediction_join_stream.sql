SELECT t.transaction_id, user_id, amount, created_at, model_name, model_version, fraud_probability, prediction_class,
       make_timestamp(epoch_us(p.prediction_timestamp)) AS prediction_timestamp,
       (epoch_us(p.prediction_timestamp) - created_at * 1000) // 1000 AS wait_ms
FROM ${payments} t
LEFT JOIN ${distinct_predictions} p
       ON p.transaction_id = t.transaction_id
      AND epoch_us(p.prediction_timestamp) - created_at * 1000 BETWEEN 0 AND 300000999
