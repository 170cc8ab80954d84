SELECT transaction_id, user_id, merchant_id, amount, currency, payment_method, card_last_four, transaction_type,
       ip_address, device_id, latitude, longitude, created_at,
       account_age_days, kyc_verified, risk_score AS user_risk_score, country AS user_country,
       total_transactions AS user_total_txns, total_amount_lifetime AS user_lifetime_amount,
       is_vpn, is_proxy, is_tor, risk_level AS device_risk_level,
       count(*) OVER five_minutes AS txn_count_5m,
       (sum(amount) OVER five_minutes)::DECIMAL(25, 2) AS total_amount_5m,
       count(*) OVER one_hour AS txn_count_1h,
       (sum(amount) OVER one_hour)::DECIMAL(25, 2) AS total_amount_1h,
       count(DISTINCT merchant_id) OVER one_hour AS unique_merchants_1h,
       count(DISTINCT ip_address) OVER one_hour AS unique_ips_1h,
       CASE WHEN card_last_four IS NOT NULL THEN count(DISTINCT user_id) OVER card END AS card_unique_users,
       CASE WHEN card_last_four IS NOT NULL THEN count(*) OVER card END AS card_txn_count
FROM ${payments}
LEFT JOIN ${user_profiles_latest} USING (user_id)
LEFT JOIN ${device_reputation} USING (device_id)
WINDOW five_minutes AS (PARTITION BY user_id, floor(created_at / 300000) ORDER BY created_at, transaction_id),
       one_hour AS (PARTITION BY user_id, floor(created_at / 3600000) ORDER BY created_at, transaction_id),
       card AS (PARTITION BY card_last_four, floor(created_at / 600000) ORDER BY created_at, transaction_id)
