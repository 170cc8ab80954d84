-- Every delta is offered to all ticks of the hour from its instant on.
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY name, tags ORDER BY micros) AS previous,
           dense_rank() OVER (ORDER BY name, tags) AS series_number
    FROM ${clean_samples}
    WHERE suffix(name, '_total') OR suffix(name, '_bucket')
), offers AS (
    SELECT series_number, micros, if(value < previous, value, value - previous) AS delta,
           (micros // 30000000 + unnest(range(-1, 122))) * 30000000 AS tick_micros
    FROM steps
    WHERE previous IS NOT NULL
), sums AS (
    SELECT series_number, tick_micros, fsum(delta) FILTER (tick_micros - micros < 300000000) AS increase_5m,
           fsum(delta) AS increase_1h
    FROM offers
    WHERE tick_micros - micros BETWEEN 0 AND 3599999999
    GROUP BY ALL
)
SELECT name, tags, make_timestamp(tick_micros) AS tick, increase_5m, increase_5m / 300 AS rate_5m, increase_1h,
       increase_1h / 3600 AS rate_1h
FROM sums
JOIN (SELECT DISTINCT series_number, name, tags FROM steps) USING (series_number)
WHERE increase_5m IS NOT NULL
