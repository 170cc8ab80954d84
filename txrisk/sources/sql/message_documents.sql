-- Each message once, with its body as "document" if that is one complete JSON value.
WITH bodies AS (
    SELECT DISTINCT *, TRY(decode(if(topic = 'orders', payload[6:], payload))) AS body FROM landed_messages
)
SELECT *, if(json_valid(body), body, NULL) AS document FROM bodies
