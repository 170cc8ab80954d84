SELECT transaction_id, model_name, model_version, fraud_probability,
       make_timestamp(epoch_us(prediction_timestamp)) AS made_at
FROM ml_predictions
QUALIFY row_number() OVER (PARTITION BY transaction_id, model_name, model_version
                           ORDER BY prediction_timestamp DESC, fraud_probability DESC) = 1
