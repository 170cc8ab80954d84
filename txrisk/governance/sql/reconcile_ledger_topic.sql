WITH sides AS (
    SELECT transaction_id, (l.amount IS NOT NULL)::BIGINT AS source_rows, count(t.amount) AS sink_rows,
           l.amount::DECIMAL(15, 2) AS source_amount, t.amount AS sink_amount, t.created_at
    FROM ledger_transactions l FULL JOIN transactions_raw t USING (transaction_id)
    GROUP BY ALL
), findings AS (
    SELECT *, 'missing' AS finding FROM sides WHERE sink_rows = 0
    UNION ALL SELECT *, 'extra' FROM sides
    WHERE source_rows = 0 AND created_at * 1000 >= (SELECT min(epoch_us(created_at)) FROM ledger_transactions)
    UNION ALL SELECT *, 'duplicated' FROM sides WHERE sink_rows > 1
    UNION ALL SELECT *, 'amount_differs' FROM sides WHERE source_amount <> sink_amount
)
SELECT transaction_id, finding, source_rows, sink_rows, source_amount, sink_amount FROM findings
