SELECT transaction_id, user_id, event_time, distance_km, time_diff_hours, velocity_kmh,
       'IMPOSSIBLE_TRAVEL' AS alert_type, if(velocity_kmh > 1000, 'CRITICAL', 'HIGH') AS severity
FROM ${geospatial_analysis}
WHERE velocity_kmh > 800
