WITH counted_payments AS (
    FROM ${payments} WHERE received_at < epoch_ms(date_trunc('minute', event_time)) + 65000
)
SELECT * FROM ${minute_volume}
