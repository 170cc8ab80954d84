WITH weights AS (
    SELECT transaction_id, model_name, model_version, prediction_timestamp, entry.key AS feature,
           max(entry.value) AS weight
    FROM (SELECT *, unnest(map_entries(feature_importance)) AS entry FROM ml_predictions)
    WHERE fraud_probability >= 0.7 AND isfinite(entry.value)
    GROUP BY ALL
), ranked AS (
    SELECT *, arg_min(feature, (-weight, feature))
                  OVER (PARTITION BY transaction_id, model_name, model_version, prediction_timestamp) AS top
    FROM weights
)
SELECT model_name, model_version, feature, count(*) AS mentions, avg(weight) AS mean_weight,
       count(*) FILTER (feature = top) AS times_top
FROM ranked
GROUP BY ALL
