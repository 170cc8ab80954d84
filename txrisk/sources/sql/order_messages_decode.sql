WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN octet_length(payload) < 6 OR hex(payload[1:1]) <> '00' THEN 'bad_frame'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len([path FOR path IN ['$.orderid', '$.ordertime', '$.address.zipcode']
                  IF json_type(document, path) <> 'NULL' AND (json_type(document, path) NOT LIKE '%BIGINT'
                     OR TRY_CAST(json_extract_string(document, path) AS BIGINT) IS NULL)]) > 0
          OR len([path FOR path IN ['$.itemid', '$.address.city', '$.address.state']
                  IF json_type(document, path) NOT IN ('NULL', 'VARCHAR')]) > 0
          OR json_type(document, '$.orderunits') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(document, '$.address') NOT IN ('NULL', 'OBJECT') THEN 'bad_type'
        ELSE 'ok' END AS status,
        if(status = 'ok', document, NULL) AS sound
    FROM ${message_documents}
    WHERE topic = 'orders'
)
SELECT partition_id, log_offset, status,
       CASE WHEN status NOT IN ('empty', 'bad_frame') THEN ('0x' || hex(payload[2:5]))::BIGINT END AS schema_id,
       (sound ->> '$.orderid')::BIGINT AS orderid, (sound ->> '$.ordertime')::BIGINT AS ordertime,
       sound ->> '$.itemid' AS itemid, (sound ->> '$.orderunits')::DOUBLE AS orderunits,
       sound ->> '$.address.city' AS city, sound ->> '$.address.state' AS state,
       (sound ->> '$.address.zipcode')::BIGINT AS zipcode
FROM checked
