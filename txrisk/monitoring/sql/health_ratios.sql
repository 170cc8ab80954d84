SELECT measure, coalesce(array_to_string(tags, ','), '') AS series, tick, value
FROM ${tagged_ratios}
