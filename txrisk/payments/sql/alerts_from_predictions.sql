-- The comprehensive feed, given the "usable_predictions" that the including statement defines.
WITH alarming AS (
    SELECT transaction_id, arg_max(fraud_probability, (prediction_timestamp, fraud_probability)) AS p
    FROM usable_predictions
    WHERE fraud_probability >= 0.7
    GROUP BY transaction_id
), measured AS (
    SELECT transaction_id, t.user_id, epoch_second, t.event_time, velocity_kmh AS speed, p,
           count(*) OVER (PARTITION BY t.user_id ORDER BY epoch_second RANGE 300 PRECEDING) > 10 AS fast
    FROM ${payments} t
    JOIN ${geospatial_analysis} USING (transaction_id)
    LEFT JOIN alarming USING (transaction_id)
), raised (transaction_id, prefix, alert_type, critical, score, probability, factor) AS (
    SELECT transaction_id, 'ML', 'ML_HIGH_RISK', p >= 0.9,
           if(p >= 0.8, 90, 70) + if(fast, 10, 0) + if(speed > 800, 10, 0), p, 'HIGH_ML_SCORE'
    FROM measured WHERE p IS NOT NULL
    UNION ALL
    SELECT transaction_id, 'VEL', 'VELOCITY_VIOLATION', false, 70, 0, 'HIGH_VELOCITY' FROM measured WHERE fast
    UNION ALL
    SELECT transaction_id, 'GEO', 'IMPOSSIBLE_TRAVEL', speed > 1000, 80, 0, 'IMPOSSIBLE_TRAVEL'
    FROM measured WHERE speed > 800
)
SELECT concat_ws('-', prefix, transaction_id, epoch_second) AS alert_id, transaction_id, user_id, alert_type,
       if(critical, 'CRITICAL', 'HIGH') AS severity, score::DOUBLE AS fraud_score, probability AS ml_probability,
       [factor] AS risk_factors, event_time AS alert_timestamp
FROM raised
JOIN measured USING (transaction_id)
