-- Each payment with its user's previous position. The distance comes from the straight chord between the two.
WITH located AS (
    SELECT transaction_id, user_id, created_at, epoch_second, event_time,
           if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude
    FROM ${payments}
), in_space AS (
    SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at, transaction_id) AS place
    FROM located
)
SELECT b.*, a.latitude AS prev_latitude, a.longitude AS prev_longitude, a.created_at AS prev_timestamp,
       a.event_time AS prev_event_time, b.epoch_second - a.epoch_second AS elapsed_seconds,
       2 * 6371 * asin(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 2) AS km
FROM in_space b
LEFT JOIN in_space a ON a.user_id = b.user_id AND a.place = b.place - 1
