-- Every ordered pair of users who have paid from the same device.
WITH used AS (SELECT DISTINCT user_id, device_id FROM transactions_raw)
SELECT a.user_id, b.user_id AS other, device_id
FROM used a
JOIN used b USING (device_id)
WHERE a.user_id <> b.user_id
