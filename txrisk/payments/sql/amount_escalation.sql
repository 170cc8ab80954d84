WITH runs AS (
    SELECT *, list(amount) OVER (PARTITION BY user_id ORDER BY created_at, transaction_id ROWS 3 PRECEDING) AS run
    FROM ${payments}
)
SELECT transaction_id, user_id, amount, run[-2] AS prev_amount_1, run[-3] AS prev_amount_2, run[-4] AS prev_amount_3,
       event_time, len(run) = 4 AND run = list_sort(list_distinct(run)) AS is_escalating
FROM runs
