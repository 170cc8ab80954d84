SELECT * FROM ${order_review_queue} ORDER BY log_offset LIMIT 10
