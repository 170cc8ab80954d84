-- Every payment is paired with all versions that are not dated after it.
WITH profiled AS (
    SELECT transaction_id,
           arg_max(account_age_days, (updated_at, change_seq)) AS account_age_days,
           arg_max(kyc_verified, (updated_at, change_seq)) AS kyc_verified,
           arg_max(risk_score, (updated_at, change_seq)) AS risk_score,
           arg_max(country, (updated_at, change_seq)) AS country,
           max(updated_at) AS profile_as_of
    FROM ${payments} p
    JOIN ${profile_change_feed} v ON v.user_id = p.user_id AND updated_at <= created_at
    GROUP BY transaction_id
), sighted AS (
    SELECT transaction_id,
           arg_max(is_vpn, (last_seen_at, log_offset)) AS is_vpn,
           arg_max(is_proxy, (last_seen_at, log_offset)) AS is_proxy,
           arg_max(is_tor, (last_seen_at, log_offset)) AS is_tor,
           arg_max(risk_level, (last_seen_at, log_offset)) AS risk_level,
           max(last_seen_at) AS device_as_of
    FROM ${payments} p
    JOIN device_fingerprints v ON v.device_id = p.device_id AND last_seen_at <= created_at
    GROUP BY transaction_id
)
SELECT *
FROM (SELECT transaction_id, user_id, device_id, created_at FROM ${payments})
LEFT JOIN profiled USING (transaction_id)
LEFT JOIN sighted USING (transaction_id)
