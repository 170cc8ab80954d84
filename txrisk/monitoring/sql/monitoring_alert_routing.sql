WITH episodes AS MATERIALIZED (
    SELECT *, coalesce([t[9:] FOR t IN tags IF prefix(t, 'cluster=')][1], '') AS cluster,
           coalesce([t[9:] FOR t IN tags IF prefix(t, 'service=')][1], '') AS service
    FROM ${tagged_episodes}
), starts AS (
    SELECT DISTINCT alert_name, cluster, service, firing_at AS incident_start
    FROM episodes a
    WHERE NOT EXISTS (
        FROM episodes b
        WHERE (b.alert_name, b.cluster, b.service) = (a.alert_name, a.cluster, a.service)
          AND b.firing_at < a.firing_at AND b.resolved_at >= a.firing_at
    )
), incidents AS (
    SELECT e.alert_name, e.cluster, e.service, severity || '-alerts' AS receiver, incident_start,
           max(resolved_at) AS incident_end
    FROM episodes e
    ASOF JOIN starts s
           ON s.alert_name = e.alert_name AND s.cluster = e.cluster AND s.service = e.service
                AND firing_at >= incident_start
    GROUP BY ALL
), sent AS (
    SELECT *, unnest(range(incident_start + INTERVAL 10 SECOND, incident_end, INTERVAL 12 HOUR)) AS notified_at
    FROM incidents
)
SELECT sent.*, (date_diff('second', incident_start, notified_at) // 43200)::INTEGER AS repeat_number,
       count(*) AS firing_series
FROM sent
JOIN episodes USING (alert_name, cluster, service)
WHERE notified_at >= firing_at AND notified_at < resolved_at
GROUP BY ALL
