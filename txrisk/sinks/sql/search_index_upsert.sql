WITH alerts AS (
    SELECT 'alerts' AS feed, transaction_id::VARCHAR AS doc_id, transaction_id, user_id, alert_type AS kind, severity,
           NULL::DOUBLE AS fraud_score, epoch_ms("timestamp") AS indexed_at
    FROM ${rule_alerts}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY list_position(
        ['HIGH_RISK_PATTERN', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_TRAVEL', 'THREAT_INTEL_MATCH'], alert_type) DESC) = 1
    UNION ALL
    SELECT 'alerts-comprehensive', alert_id, transaction_id, user_id, alert_type, severity, fraud_score, alert_timestamp
    FROM ${comprehensive_alerts}
), documents AS (
    FROM alerts ANTI JOIN (FROM ${verdicts} WHERE NOT is_fraud) USING (transaction_id)
    UNION ALL
    SELECT 'scores', transaction_id::VARCHAR, transaction_id, user_id, decision, NULL, fraud_score, epoch_ms(created_at)
    FROM ${fraud_scores}
)
SELECT 'risk-' || feed || strftime(indexed_at, '-%Y%m%d') AS index_name, doc_id, user_id, kind, severity, fraud_score,
       indexed_at
FROM documents
