-- Each payment once, with its time in the forms that other statements use.
SELECT DISTINCT *,
       floor(created_at / 1000)::BIGINT AS epoch_second,
       make_timestamp(epoch_second * 1000000) AS event_time,
       floor(created_at / 2592000000)::BIGINT AS month_number
FROM transactions_raw
