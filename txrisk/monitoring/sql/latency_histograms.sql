WITH observations (metric, observed_at, millis, le) AS (
    SELECT 'processing', epoch_ms(received_at), greatest(received_at - created_at, 0),
           unnest(['0.01', '0.05', '0.1', '0.5', '1.0', '5.0', '+Inf'])
    FROM ${payments}
    UNION ALL
    SELECT 'inference', made_at, inference_latency_ms, unnest(['0.001', '0.01', '0.05', '0.1', '0.5', '+Inf'])
    FROM ${latency_observations}
)
SELECT metric, date_trunc('hour', observed_at) AS window_start, le,
       count(*) FILTER (le = '+Inf' OR millis <= TRY_CAST(le AS DECIMAL(10, 3)) * 1000) AS bucket_count
FROM observations
GROUP BY ALL
