-- Every row of the personal tables, beside each user with a closed account whom it is about.
WITH closed AS (
    SELECT user_id FROM profile_changes WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING arg_max(operation_type, change_seq) = 'delete'
), paid AS (
    SELECT user_id, transaction_id FROM transactions_raw JOIN closed USING (user_id)
    UNION SELECT user_id, transaction_id FROM ledger_transactions JOIN closed USING (user_id)
), records (table_name, record_id, own_user, own_payment) AS (
    SELECT 'transactions_raw', transaction_id, user_id, NULL FROM transactions_raw
    UNION ALL SELECT 'ledger_transactions', transaction_id, user_id, NULL FROM ledger_transactions
    UNION ALL SELECT 'profile_changes', change_seq, user_id, NULL FROM profile_changes
    UNION ALL SELECT 'device_fingerprints', log_offset, user_id, NULL FROM device_fingerprints
    UNION ALL SELECT 'ml_predictions', transaction_id, NULL, transaction_id FROM ml_predictions
    UNION ALL SELECT 'fraud_labels', label_id, NULL, transaction_id FROM fraud_labels
)
SELECT table_name, record_id, row_id, coalesce(closed.user_id, paid.user_id) AS user_id
FROM (SELECT *, row_number() OVER () AS row_id FROM records)
LEFT JOIN closed ON closed.user_id = own_user
LEFT JOIN paid ON paid.transaction_id = own_payment
