-- The members of each "item" of "objects", which the including statement defines, as text in a map per JSON type.
WITH members AS (
    SELECT *, [{key: name, value: json_extract_string(item, '/' || name)} FOR name IN json_keys(item)] AS entries
    FROM objects
    WHERE json_type(item) = 'OBJECT'
)
SELECT * EXCLUDE (entries),
       map_from_entries([e FOR e IN entries IF json_type(item, '/' || e.key) = 'VARCHAR']) AS strings,
       map_from_entries([e FOR e IN entries
            IF json_type(item, '/' || e.key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers,
       map_from_entries([(e.key, TRY_CAST(e.value AS BIGINT)) FOR e IN entries
                         IF json_type(item, '/' || e.key) IN ('BIGINT', 'UBIGINT')]) AS integers
FROM members
