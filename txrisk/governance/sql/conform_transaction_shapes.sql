WITH objects AS (
    SELECT partition_id, log_offset, document AS item FROM ${message_documents} WHERE topic = 'transactions-short'
), shapes AS (
    SELECT * EXCLUDE (received_at), 'full' AS shape, [1] AS preference FROM transactions_raw
    UNION ALL BY NAME
    SELECT transaction_id, user_id, merchant_id, amount, upper(transaction_type) AS transaction_type, ip_address,
           device_id, floor(epoch_us(created_at) / 1000)::BIGINT AS created_at, 'database' AS shape, [2] AS preference
    FROM ledger_transactions
    UNION ALL BY NAME
    SELECT integers['transaction_id'] AS transaction_id, integers['user_id'] AS user_id,
           integers['merchant_id'] AS merchant_id,
           TRY_CAST(round(TRY_CAST(numbers['amount'] AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS amount,
           strings['currency'] AS currency, strings['payment_method'] AS payment_method,
           strings['ip_address'] AS ip_address, strings['device_id'] AS device_id,
           numbers['latitude']::DOUBLE AS latitude, numbers['longitude']::DOUBLE AS longitude,
           integers['created_at'] AS created_at, 'short' AS shape, [3, partition_id, log_offset] AS preference
    FROM ${typed_members}
)
SELECT * EXCLUDE (preference)
FROM shapes
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY preference) = 1
