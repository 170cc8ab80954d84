WITH counted_payments AS ${payments}
SELECT * FROM ${minute_volume}
