-- The current verdict on each investigated payment.
SELECT transaction_id, arg_max(is_fraud, label_id) AS is_fraud
FROM fraud_labels
GROUP BY transaction_id
