WITH gauges AS ${tagged_ticks}, rates AS ${tagged_rates}, ratios (measure, tags, tick, value) AS (
    SELECT 'disk_free', tags, tick, a.value / nullif(b.value, 0)
    FROM gauges a JOIN gauges b USING (tags, tick)
    WHERE a.name = 'node_filesystem_avail_bytes' AND b.name = 'node_filesystem_size_bytes'
    UNION ALL
    SELECT 'memory_used', tags, tick, (b.value - a.value) / nullif(b.value, 0)
    FROM gauges a JOIN gauges b USING (tags, tick)
    WHERE a.name = 'node_memory_MemAvailable_bytes' AND b.name = 'node_memory_MemTotal_bytes'
    UNION ALL
    SELECT 'cpu_used', [t FOR t IN tags IF prefix(t, 'cluster=') OR prefix(t, 'instance=')], tick,
           100 - 100 * avg(rate_5m)
    FROM rates
    WHERE name = 'node_cpu_seconds_total' AND 'mode=idle' IN tags
    GROUP BY ALL
    UNION ALL
    SELECT 'false_positive_share', [t FOR t IN tags IF prefix(t, 'cluster=') OR prefix(t, 'service=')], tick,
           sum(rate_1h) FILTER (name = 'fraud_false_positives_total')
               / nullif(sum(rate_1h) FILTER (name = 'fraud_alerts_total'), 0)
    FROM rates
    GROUP BY ALL
)
SELECT * FROM ratios WHERE value IS NOT NULL
