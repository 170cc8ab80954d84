SELECT transaction_id, coalesce(t.user_id, l.user_id) AS user_id, coalesce(t.merchant_id, l.merchant_id) AS merchant_id,
       coalesce(l.amount, t.amount) AS amount,
       coalesce(epoch_ms(t.created_at), make_timestamp(epoch_us(l.created_at))) AS created_at,
       if(t.amount IS NULL OR l.amount <> t.amount, TIMESTAMP '2025-04-27', epoch_ms(t.created_at)) AS updated_at,
       CASE WHEN t.amount IS NULL THEN 'inserted' WHEN l.amount <> t.amount THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ${payments} t
FULL JOIN ledger_transactions l USING (transaction_id)
