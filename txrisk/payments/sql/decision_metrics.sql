SELECT strftime(epoch_ms(created_at), '%Y-%m-%d %H:%M:00') AS window_start, count(*) AS total_transactions,
       count(*) FILTER (decision = 'BLOCK') AS blocked_count,
       count(*) FILTER (decision = 'REVIEW') AS review_count,
       count(*) FILTER (decision = 'CHALLENGE') AS challenge_count,
       count(*) FILTER (decision = 'APPROVE') AS approved_count,
       avg(fraud_score) AS avg_fraud_score, max(fraud_score) AS max_fraud_score
FROM ${fraud_scores}
GROUP BY window_start
