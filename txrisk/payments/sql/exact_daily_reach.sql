-- The exact counts that the daily reach report estimates.
WITH visits AS (
    SELECT coalesce(merchant_category, 'unknown') AS merchant_category, event_time::DATE AS activity_date,
           user_id, device_id, ip_address
    FROM ${payments}
    LEFT JOIN merchant_info USING (merchant_id)
)
SELECT merchant_category, activity_date, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices,
       count(DISTINCT ip_address) AS ips,
       (SELECT count(DISTINCT user_id) FROM visits w
        WHERE w.merchant_category = v.merchant_category AND v.activity_date - w.activity_date BETWEEN 0 AND 29)
           AS users_30d
FROM visits v
GROUP BY merchant_category, activity_date
