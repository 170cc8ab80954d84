WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM ${payments}
)
SELECT user_id, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS txn_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, list_sort(list(transaction_id)) AS transaction_ids,
       min(event_time) AS pattern_start, max(event_time) AS pattern_end, 'RAPID_FIRE' AS pattern_type
FROM windowed
GROUP BY user_id, window_start
HAVING txn_count >= 5
