SELECT transaction_id, user_id, ip_address, device_id, indicator_type, threat_level, confidence_score,
       'THREAT_INTEL_MATCH' AS alert_type, threat_level AS severity, created_at
FROM ${payments}
JOIN ${fraud_indicators} ON indicator_key = ip_address
