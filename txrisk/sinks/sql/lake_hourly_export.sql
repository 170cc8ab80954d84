WITH exported (topic, transaction_id, moment) AS (
    SELECT 'transactions-enriched', transaction_id, epoch_ms(created_at) FROM ${payments}
    UNION ALL SELECT 'fraud-alerts-comprehensive', transaction_id, alert_timestamp FROM ${comprehensive_alerts}
    UNION ALL SELECT 'ml-predictions', transaction_id, make_timestamp(epoch_us(prediction_timestamp))
    FROM ml_predictions
)
SELECT topic, strftime(moment, 'year=%Y/month=%m/day=%d/hour=%H') AS folder, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_transactions, min(moment) AS first_time, max(moment) AS last_time
FROM exported
GROUP BY ALL
