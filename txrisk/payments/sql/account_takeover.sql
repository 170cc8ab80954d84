SELECT p.transaction_id, p.user_id, p.device_id, p.ip_address, p.event_time,
       count(q.user_id) = count(*) FILTER (q.device_id <> p.device_id) AS is_new_device,
       count(*) FILTER (q.ip_address = p.ip_address) = 0 AS is_new_ip,
       'ACCOUNT_TAKEOVER' AS alert_type
FROM ${payments} p
LEFT JOIN ${payments} q
       ON q.user_id = p.user_id AND q.epoch_second >= p.epoch_second - 2592000
            AND q.epoch_second < p.epoch_second - 86400
WHERE p.amount > 100
GROUP BY p.transaction_id, p.user_id, p.device_id, p.ip_address, p.event_time
HAVING is_new_device
