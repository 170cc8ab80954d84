WITH timed (dataset, moment, days, on_expiry) AS (
    SELECT 'transactions', epoch_ms(created_at), 2555, 'archive' FROM transactions_raw
    UNION ALL SELECT 'alerts', alert_timestamp, 2555, 'archive' FROM ${comprehensive_alerts}
    UNION ALL SELECT 'scores', epoch_ms(created_at), 365, 'archive' FROM ${fraud_scores}
    UNION ALL SELECT 'predictions', make_timestamp(epoch_us(prediction_timestamp)), 365, 'delete' FROM ml_predictions
)
SELECT dataset, if(moment < TIMESTAMP '2025-04-26' - to_days(days), on_expiry, 'keep') AS action,
       moment::DATE AS record_date, count(*) AS row_count, min(moment) AS oldest, max(moment) AS newest
FROM timed
GROUP BY ALL
