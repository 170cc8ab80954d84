SELECT table_name, count(DISTINCT row_id) AS rows_before,
       count(DISTINCT row_id) FILTER (user_id IS NOT NULL) AS rows_erased, rows_before - rows_erased AS rows_after
FROM unnest(['transactions_raw', 'ledger_transactions', 'profile_changes', 'device_fingerprints', 'ml_predictions',
             'fraud_labels']) names (table_name)
LEFT JOIN ${subject_records} USING (table_name)
GROUP BY table_name
