WITH fields (source_table, record_id, field_name, found_value, required) AS (
    SELECT 'transactions_raw', transaction_id, unnest(['currency', 'payment_method', 'transaction_type', 'status']),
           unnest([currency, payment_method, transaction_type, status]), true
    FROM transactions_raw
    UNION
    SELECT 'profile_changes', change_seq, name,
         if(name = 'user_id', user_id::VARCHAR, to_json(full_document) ->> name), true
    FROM (SELECT *, unnest(['user_id', 'account_age_days', 'risk_score', 'country', 'preferred_currency',
                            'total_transactions', 'total_amount_lifetime', 'updated_at']) AS name
          FROM profile_changes WHERE full_document IS NOT NULL)
    UNION
    SELECT 'fraud_intel', log_offset, unnest(['indicator_type', 'threat_level']),
         unnest([indicator_type, threat_level]), false
    FROM fraud_intel
), domains (field_name, codes) AS (
    VALUES ('payment_method', ['CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', 'DIGITAL_WALLET', 'CRYPTO']),
           ('transaction_type', ['PURCHASE', 'REFUND', 'WITHDRAWAL', 'DEPOSIT', 'TRANSFER']),
           ('status', ['PENDING', 'APPROVED', 'DECLINED', 'BLOCKED', 'UNDER_REVIEW']),
           ('indicator_type', ['IP', 'EMAIL', 'CARD', 'DEVICE']),
           ('threat_level', ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'])
)
SELECT source_table, record_id, field_name, if(found_value IS NULL, 'missing', 'not_in_domain') AS violation,
     found_value
FROM fields LEFT JOIN domains USING (field_name)
WHERE (required AND found_value IS NULL) OR NOT list_contains(codes, found_value)
