SELECT source_table, row_key, row_image, log_position, ts_ms
FROM ${captured_changes}
QUALIFY log_position = max(log_position) OVER (PARTITION BY source_table, row_key) AND row_image IS NOT NULL
