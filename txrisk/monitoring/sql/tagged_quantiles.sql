WITH bounded AS (
    SELECT name, [tag FOR tag IN tags IF NOT prefix(tag, 'le=')] AS others, tick, increase_5m,
           [tag[4:] FOR tag IN tags IF prefix(tag, 'le=')][1] AS le, TRY_CAST(le AS DOUBLE) AS bound
    FROM ${tagged_rates}
    WHERE suffix(name, '_bucket') AND bound > 0 AND (isfinite(bound) OR le = '+Inf')
), buckets AS (
    SELECT DISTINCT name, others AS tags, tick, bound,
           max(increase_5m) OVER (PARTITION BY name, others, tick ORDER BY bound) AS n
    FROM bounded
), placed AS (
    SELECT *, lag(bound, 1, 0) OVER (histogram ORDER BY bound) AS lower_bound,
           lag(n, 1, 0) OVER (histogram ORDER BY bound) AS below,
           max(n) FILTER (isinf(bound)) OVER histogram AS observations,
           max(bound) FILTER (isfinite(bound)) OVER histogram AS highest
    FROM buckets
    WINDOW histogram AS (PARTITION BY name, tags, tick)
), estimates AS (
    SELECT *, if(isinf(bound), highest,
                 lower_bound + (bound - lower_bound) * (q * observations / 100 - below) / nullif(n - below,
                      0)) AS estimate
    FROM (SELECT *, unnest([95, 99]) AS q FROM placed)
    WHERE observations > 0 AND highest IS NOT NULL AND 100 * n >= q * observations
)
SELECT name, tags, tick, observations, arg_min(estimate, bound) FILTER (q = 95) AS p95,
       arg_min(estimate, bound) FILTER (q = 99) AS p99
FROM estimates
GROUP BY ALL
