WITH marked AS (
    SELECT *, max(event_time) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 5 SECOND AS watermark
    FROM ${payments}
)
SELECT transaction_id, user_id, received_at, event_time, watermark,
       date_diff('second', event_time, watermark) AS seconds_behind,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark AS misses_1m,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE <= watermark AS misses_5m,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR <= watermark AS misses_1h
FROM marked
WHERE event_time < watermark
