SELECT DISTINCT change_seq, operation_type, user_id,
       CASE WHEN full_document IS NOT NULL
            THEN struct_update(full_document, email := sha256(full_document.email),
                 phone := sha256(full_document.phone))
       END AS full_document
FROM profile_changes
