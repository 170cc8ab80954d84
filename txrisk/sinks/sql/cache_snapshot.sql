-- Without the JSON value, whose layout is free.
WITH writes (cache_key, user_id, score, written_at, place) AS (
    SELECT 'fraud:fraud-scores:' || transaction_id, user_id, fraud_score, epoch_ms(created_at), 0 FROM ${fraud_scores}
    UNION ALL
    SELECT 'fraud:user-profiles:' || user_id, user_id, risk_score, epoch_ms(updated_at), change_seq
    FROM ${profile_change_feed} WHERE user_id IS NOT NULL
)
SELECT cache_key, user_id, score, written_at + INTERVAL 86400 SECOND AS expires_at
FROM writes
WHERE written_at <= TIMESTAMP '2025-04-26'
QUALIFY place = max(place) OVER (PARTITION BY cache_key) AND expires_at > TIMESTAMP '2025-04-26'
