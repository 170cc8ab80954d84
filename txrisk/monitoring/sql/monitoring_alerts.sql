SELECT alert_name, coalesce(array_to_string(tags, ','), '') AS series, severity, pending_at, firing_at, resolved_at
FROM ${tagged_episodes}
