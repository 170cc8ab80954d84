SELECT DISTINCT change_seq, user_id, unnest(full_document)
FROM profile_changes
WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL
