WITH gauges AS ${tagged_ticks}, rates AS ${tagged_rates}, lines (panel, tags, tick, value) AS (
    SELECT 'processing_rate', tags, tick, rate_5m FROM rates WHERE name = 'transactions_processed_total'
    UNION ALL
    SELECT 'alert_rate', tags, tick, rate_5m FROM rates
    WHERE name = 'fraud_alerts_total' AND list_has_any(tags, ['severity=CRITICAL', 'severity=HIGH', 'severity=MEDIUM'])
    UNION ALL
    SELECT 'latency_p99', tags, tick, p99 FROM ${tagged_quantiles}
    WHERE name = 'transaction_processing_duration_seconds_bucket'
    UNION ALL
    SELECT regexp_replace(name, '^(kafka|ml)_', ''), tags, tick, value FROM gauges
    WHERE name IN ('kafka_consumer_lag', 'ml_model_accuracy', 'ml_model_precision', 'ml_model_recall')
    UNION ALL
    SELECT 'decisions', [t FOR t IN tags IF prefix(t, 'decision=')], tick, sum(value) FROM gauges
    WHERE name = 'fraud_decisions_total'
    GROUP BY ALL
)
SELECT panel, coalesce(array_to_string(tags, ','), '') AS series, tick, value FROM lines
