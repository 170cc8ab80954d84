WITH RECURSIVE links AS MATERIALIZED ${device_links}, reached (user_id, hops, nearest_suspect) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM ${threat_intel_matches} WHERE threat_level IN ('HIGH', 'CRITICAL')
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN links USING (user_id)
    WHERE other NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
