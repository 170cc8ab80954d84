SELECT transaction_id, user_id, created_at, prev_timestamp, distance_km, time_hours, speed_kmh,
       'IMPOSSIBLE_TRAVEL' AS alert_type, 'HIGH' AS severity
FROM ${travel_speed}
WHERE speed_kmh > 1000
