WITH alerts AS (
    SELECT *, alert_timestamp::DATE AS kpi_date
    FROM ${comprehensive_alerts} LEFT JOIN ${verdicts} USING (transaction_id)
), scores AS (
    SELECT *, epoch_ms(created_at)::DATE AS kpi_date FROM ${fraud_scores} LEFT JOIN ${verdicts} USING (transaction_id)
), parts (kpi_date, metric, dimension, part) AS (
    SELECT kpi_date, 'fraud_alerts_total', severity || '/' || alert_type, 1 FROM alerts
    UNION ALL SELECT kpi_date, 'fraud_true_positives_total', 'all', 1 FROM alerts WHERE is_fraud
    UNION ALL SELECT kpi_date, 'fraud_false_positives_total', 'all', 1 FROM alerts WHERE NOT is_fraud
    UNION ALL SELECT kpi_date, 'fraud_decisions_total', decision, 1 FROM scores
    UNION ALL SELECT kpi_date, 'fraud_amount_blocked', 'all', amount FROM scores WHERE decision = 'BLOCK'
    UNION ALL SELECT kpi_date, 'fraud_amount_saved', 'all', amount FROM scores WHERE decision = 'BLOCK' AND is_fraud
)
SELECT kpi_date, metric, dimension, sum(part)::DECIMAL(25, 2) AS value FROM parts GROUP BY ALL
