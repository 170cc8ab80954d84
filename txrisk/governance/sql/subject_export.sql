SELECT user_id, table_name, count(*) AS row_count, count(DISTINCT record_id) AS distinct_ids,
       min(record_id) AS first_id, max(record_id) AS last_id
FROM ${subject_records}
WHERE user_id IS NOT NULL
GROUP BY ALL
