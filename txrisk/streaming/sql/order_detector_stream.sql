WITH numbered_orders AS (
    SELECT *, [partition_id, log_offset] AS place FROM ${order_messages_decode} WHERE status = 'ok'
)
SELECT place[1] AS partition_id, place[2] AS log_offset, * EXCLUDE (place) FROM ${held_order_records}
