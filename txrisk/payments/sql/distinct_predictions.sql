SELECT DISTINCT * EXCLUDE (feature_importance, inference_latency_ms)
FROM ml_predictions
