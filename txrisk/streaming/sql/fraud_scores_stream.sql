WITH scored_inputs AS (
    SELECT l.*, risk_score AS user_risk_score, amount, merchant_id, txn_count_5m
    FROM ${point_in_time_lookup} l
    JOIN ${transactions_enriched} USING (transaction_id)
)
SELECT * FROM ${score_components}
