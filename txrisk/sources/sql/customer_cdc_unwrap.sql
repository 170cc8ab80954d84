SELECT log_position, 'mysql-mysql-cdc.' || source_db || '.' || source_table AS destination, row_key, row_image,
       row_image IS NULL AS is_tombstone
FROM ${captured_changes}
