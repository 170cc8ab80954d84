SELECT transaction_id, p.user_id, merchant_id, p.amount, p.event_time, txn_count_5m, total_amount_5m,
       unique_merchants_1h, distance_km, velocity_kmh, fraud_probability, prediction_class, model_name, model_version,
       CASE WHEN fraud_probability >= 0.8 THEN 90 WHEN fraud_probability >= 0.6 THEN 70
            WHEN fraud_probability >= 0.4 THEN 50 ELSE 30 END
           + if(txn_count_5m > 10, 10, 0) + if(velocity_kmh > 800, 10, 0) AS combined_risk_score
FROM ${payments} p
JOIN ${velocity_analysis} USING (transaction_id)
JOIN ${geospatial_analysis} USING (transaction_id)
LEFT JOIN ${distinct_predictions} USING (transaction_id)
