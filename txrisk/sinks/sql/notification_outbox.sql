-- Without the JSON body, whose layout is free.
SELECT channel, alert_id, transaction_id, user_id, alert_type, severity, alert_timestamp, text, routing_key
FROM ${comprehensive_alerts}
JOIN (VALUES ('chat', 'CRITICAL', 'CRITICAL FRAUD ALERT', NULL), ('pager', 'CRITICAL', NULL, 'risk-oncall'),
             ('pager', 'HIGH', NULL, 'risk-oncall')) channels (channel, severity, text, routing_key) USING (severity)
