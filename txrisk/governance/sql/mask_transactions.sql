SELECT DISTINCT * EXCLUDE (received_at) REPLACE (
    lpad(right(card_last_four, 4), length(card_last_four)::INTEGER, '*') AS card_last_four,
    if(regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
           AND list_max(TRY_CAST(string_split(ip_address, '.') AS INTEGER[])) <= 255,
       regexp_replace(ip_address, '[0-9]+\z', '0'), sha256(ip_address)) AS ip_address
)
FROM transactions_raw
