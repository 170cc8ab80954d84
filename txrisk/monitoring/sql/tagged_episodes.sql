WITH readings (metric, statistic, tags, tick, value) AS (
    SELECT name, 'value', tags, tick, value FROM ${tagged_ticks}
    UNION ALL SELECT name, unnest(['rate', 'increase']), tags, tick, unnest([rate_5m, increase_5m]) FROM ${tagged_rates}
    UNION ALL SELECT name, unnest(['p95', 'p99']), tags, tick, unnest([p95, p99]) FROM ${tagged_quantiles}
    UNION ALL SELECT measure, 'ratio', tags, tick, value FROM ${tagged_ratios}
), rules (alert_name, severity, every, metric, statistic, tag, side, threshold, hold) AS (
    -- "side" is the sign that the value minus the threshold must have.
    VALUES ('KafkaBrokerDown', 'critical', 30, 'up', 'value', 'job=kafka-brokers', 0, 0, 1),
           ('HighFraudAlertRate', 'critical', 30, 'fraud_alerts_total', 'rate', NULL, 1, 100, 5),
           ('CriticalFraudAlertsSpike', 'critical', 30, 'fraud_alerts_total', 'increase', 'severity=CRITICAL', 1, 50,
                2),
           ('HighStreamProcessingLag', 'critical', 30, 'kafka_consumer_lag', 'value', NULL, 1, 10000, 5),
           ('KafkaConnectorFailed', 'critical', 30, 'kafka_connect_connector_status', 'value', 'state=FAILED', 1, 0, 1),
           ('HighTransactionLatency', 'high', 60, 'transaction_processing_duration_seconds_bucket', 'p99', NULL, 1,
                0.5, 5),
           ('HighMLInferenceLatency', 'high', 60, 'ml_inference_duration_seconds_bucket', 'p95', NULL, 1, 0.2, 5),
           ('SchemaRegistryDown', 'high', 60, 'up', 'value', 'job=schema-registry', 0, 0, 2),
           ('HighErrorRate', 'high', 60, 'scoring_errors_total', 'rate', NULL, 1, 10, 5),
           ('DiskSpaceLow', 'high', 60, 'disk_free', 'ratio', NULL, -1, 0.1, 5),
           ('ElevatedFalsePositiveRate', 'medium', 120, 'false_positive_share', 'ratio', NULL, 1, 0.3, 10),
           ('HighMemoryUsage', 'medium', 120, 'memory_used', 'ratio', NULL, 1, 0.85, 10),
           ('HighCPUUsage', 'medium', 120, 'cpu_used', 'ratio', NULL, 1, 80, 10)
), met AS (
    SELECT *, epoch(tick) / every - row_number() OVER (PARTITION BY alert_name, tags ORDER BY tick) AS run
    FROM readings JOIN rules USING (metric, statistic)
    WHERE (tag IS NULL OR tag IN tags) AND epoch(tick) % every = 0 AND sign(round(value, 9) - threshold::DOUBLE) = side
)
SELECT alert_name, tags, severity, min(tick) AS pending_at, min(tick) + to_minutes(hold) AS firing_at,
       max(tick) + to_seconds(every) AS resolved_at
FROM met
GROUP BY alert_name, tags, severity, every, hold, run
HAVING firing_at <= max(tick)
