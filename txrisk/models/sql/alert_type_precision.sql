WITH flags AS (
    SELECT 'rule_alerts' AS feed, alert_type, transaction_id FROM ${rule_alerts}
    UNION ALL SELECT 'comprehensive_alerts', alert_type, transaction_id FROM ${comprehensive_alerts}
    UNION ALL SELECT 'behavioral_anomalies', alert_type, transaction_id FROM ${behavioral_anomalies}
    UNION ALL SELECT 'account_takeover', alert_type, transaction_id FROM ${account_takeover}
), known AS (
    FROM ${verdicts} SEMI JOIN transactions_raw USING (transaction_id)
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS detectors FROM flags LEFT JOIN known USING (transaction_id)
)
SELECT feed, alert_type, count(*) AS alerts, count(*) FILTER (is_fraud) AS true_positives,
       count(*) FILTER (NOT is_fraud) AS false_positives, count(*) FILTER (is_fraud AND detectors = 1) AS sole_catches,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif((SELECT count(*) FROM known WHERE is_fraud), 0) AS recall
FROM judged
GROUP BY feed, alert_type
