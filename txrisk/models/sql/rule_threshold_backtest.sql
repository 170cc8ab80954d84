WITH judged AS (FROM ${fraud_scores_stream} LEFT JOIN ${verdicts} USING (transaction_id))
SELECT threshold::INTEGER AS threshold, count(transaction_id) AS flagged,
       count(*) FILTER (is_fraud) AS true_positives, count(*) FILTER (NOT is_fraud) AS false_positives,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(25, 2) AS amount_saved,
       coalesce(sum(amount) FILTER (NOT is_fraud), 0)::DECIMAL(25, 2) AS amount_refused,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif((SELECT count(*) FROM judged WHERE is_fraud), 0) AS recall
FROM generate_series(0, 130, 5) thresholds (threshold)
LEFT JOIN judged ON fraud_score >= threshold
GROUP BY thresholds.threshold
