WITH failures (subject, record_id, user_id, rule) AS (
    SELECT 'transactions', transaction_id, user_id, 'transaction_amount_validation'
    FROM transactions_raw WHERE amount <= 0 OR amount >= 1000000
    UNION SELECT 'ledger', transaction_id, user_id, 'transaction_amount_validation'
    FROM ledger_transactions WHERE amount <= 0 OR amount >= 1000000
    UNION SELECT 'ledger', transaction_id, user_id, 'required_fields_check'
    FROM ledger_transactions WHERE created_at IS NULL
    UNION SELECT 'profiles', change_seq, user_id, 'required_fields_check'
    FROM profile_changes
    WHERE operation_type IN ('insert', 'update', 'replace') AND (user_id IS NULL OR full_document.updated_at IS NULL)
    UNION SELECT 'scores', transaction_id, user_id, 'fraud_score_range'
    FROM ${fraud_scores} WHERE fraud_score NOT BETWEEN 0 AND 100
)
SELECT subject, record_id, user_id, list_sort(list(rule)) AS failed_rules FROM failures GROUP BY ALL
