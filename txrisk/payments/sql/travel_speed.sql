SELECT transaction_id, user_id, latitude, longitude, created_at, prev_latitude, prev_longitude, prev_timestamp,
       km AS distance_km, (created_at - prev_timestamp) / 3600000 AS time_hours, km / time_hours AS speed_kmh
FROM ${consecutive_places}
WHERE km IS NOT NULL AND created_at > prev_timestamp
