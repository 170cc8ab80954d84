SELECT DISTINCT transaction_id, model_name, model_version, make_timestamp(epoch_us(prediction_timestamp)) AS made_at,
       inference_latency_ms
FROM ml_predictions
WHERE inference_latency_ms IS NOT NULL
