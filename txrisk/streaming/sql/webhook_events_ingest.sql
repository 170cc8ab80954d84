-- Without the whole event as JSON, whose layout is free.
WITH bodies AS (
    SELECT *, if(json_type(document) = 'OBJECT', [document::JSON], json_extract(document, '$[*]')) AS events
    FROM ${message_documents}
    WHERE topic = 'webhook-events'
), objects AS (
    SELECT partition_id, log_offset, record_ts, unnest(events) AS item, generate_subscripts(events, 1) - 1 AS place
    FROM bodies
)
SELECT partition_id, log_offset, place::INTEGER AS "position", make_timestamp(epoch_us(record_ts)) AS record_ts,
       strings['event_id'] AS event_id, strings['event_type'] AS event_type, integers['occurred_at'] AS occurred_at
FROM ${typed_members}
