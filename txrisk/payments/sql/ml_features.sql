SELECT transaction_id, v.user_id, amount, v.event_time, hour(v.event_time)::INTEGER AS hour_of_day,
       dayofweek(v.event_time)::INTEGER + 1 AS day_of_week, (day_of_week >= 6)::INTEGER AS is_weekend,
       account_age_days, kyc_verified, risk_score AS user_risk_score, total_transactions AS user_lifetime_txns,
       txn_count_1m, txn_count_5m, txn_count_1h, total_amount_1m, total_amount_5m, total_amount_1h,
       unique_merchants_5m, unique_ips_1h, distance_km, velocity_kmh,
       avg_amount AS user_avg_amount, stddev_amount AS user_stddev_amount, amount_z_score,
       if(total_transactions > 0, amount::DOUBLE * total_transactions / nullif(total_amount_lifetime, 0), 0)
           AS amount_vs_avg_ratio,
       total_amount_1h / txn_count_1h AS avg_amount_1h
FROM ${velocity_analysis} v
JOIN ${geospatial_analysis} USING (transaction_id)
JOIN ${previous_baselines} USING (transaction_id)
LEFT JOIN ${user_profiles_latest} u ON u.user_id = v.user_id
