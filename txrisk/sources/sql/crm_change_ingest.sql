WITH objects AS (SELECT *, document AS item FROM ${message_documents} WHERE topic = 'crm-changes')
SELECT partition_id, log_offset, make_timestamp(epoch_us(record_ts)) AS record_ts, strings['entity'] AS entity,
       strings['record_id'] AS record_id, strings['change_type'] AS change_type, integers['replay_id'] AS replay_id,
       list_sort(coalesce(json_keys(item, '$.fields'), [])) AS changed_fields,
       [name FOR name IN changed_fields IF json_type(item, '/fields/' || name) = 'NULL'] AS cleared_fields,
       if(json_type(item, '$.fields.status') = 'VARCHAR', item ->> '$.fields.status', NULL) AS status
FROM ${typed_members}
WHERE entity IN ('Account', 'Contact', 'Case') AND record_id IS NOT NULL AND change_type IS NOT NULL
  AND replay_id IS NOT NULL
