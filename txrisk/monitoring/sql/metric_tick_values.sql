SELECT name, coalesce(array_to_string(tags, ','), '') AS series, tick, value, sample_ts
FROM ${tagged_ticks}
