WITH objects AS (
    SELECT partition_id, log_offset, record_ts, unnest(threats) AS item, generate_subscripts(threats, 1) - 1 AS place
    FROM (SELECT *, json_extract(document, '$.threats[*]') AS threats FROM ${message_documents})
    WHERE topic = 'threat-feed'
)
SELECT partition_id, log_offset, place::INTEGER AS "position", make_timestamp(epoch_us(record_ts)) AS record_ts,
       strings['indicator_id'] AS indicator_id, strings['indicator_type'] AS indicator_type,
       strings['indicator_value'] AS indicator_value, strings['threat_level'] AS threat_level,
       strings['threat_category'] AS threat_category, integers['first_reported_at'] AS first_reported_at,
       numbers['confidence_score']::DOUBLE AS confidence_score
FROM ${typed_members}
