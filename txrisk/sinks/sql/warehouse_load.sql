WITH loaded (table_name, period, control) AS (
    SELECT 'TRANSACTIONS', epoch_ms(created_at)::DATE::VARCHAR, total_amount_1h FROM ${transactions_enriched}
    UNION ALL SELECT 'FRAUD_SCORES', epoch_ms(created_at)::DATE::VARCHAR, fraud_score::BIGINT FROM ${fraud_scores}
    UNION ALL SELECT 'USER_PROFILES', 'all', coalesce(total_amount_lifetime, 0) FROM ${user_profiles_latest}
    UNION ALL SELECT 'METRICS', window_start[:10], total_transactions FROM ${decision_metrics}
)
SELECT table_name, period, count(*) AS row_count, sum(control)::DECIMAL(38, 2) AS control_total FROM loaded GROUP BY ALL
