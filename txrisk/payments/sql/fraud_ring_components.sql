WITH RECURSIVE links AS MATERIALIZED ${device_links}, reachable (origin, user_id) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT origin, other FROM reachable JOIN links USING (user_id) WHERE other > origin
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY user_id
), devices AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT device_id) AS shared_devices
    FROM members JOIN links USING (user_id)
    GROUP BY ring_id
), spent AS (
    SELECT ring_id, sum(amount)::DECIMAL(25, 2) AS ring_amount
    FROM members JOIN ${payments} USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, shared_devices, ring_amount
FROM members JOIN devices USING (ring_id) JOIN spent USING (ring_id)
WHERE ring_size >= 3
