SELECT name, coalesce(array_to_string(tags, ','), '') AS series, tick, observations, p95, p99
FROM ${tagged_quantiles}
