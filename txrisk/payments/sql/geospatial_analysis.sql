SELECT transaction_id, user_id, latitude, longitude, event_time, prev_latitude, prev_longitude, prev_event_time,
       if(prev_latitude IS NULL, 0, km) AS distance_km, coalesce(elapsed_seconds, 0) / 3600 AS time_diff_hours,
       if(time_diff_hours = 0, 0, km / time_diff_hours) AS velocity_kmh
FROM ${consecutive_places}
