WITH usable AS (
    SELECT * FROM timed_records WHERE wiki <> '' AND title <> '' AND "user" <> ''
)
SELECT
    n.sequence_number AS new_sequence_number,
    e.sequence_number AS edit_sequence_number,
    wiki, title,
    n."user" AS creator,
    e."user" AS editor,
    to_timestamp(n.timestamp) AS created_at,
    e.timestamp - n.timestamp AS delay_seconds
FROM usable n JOIN usable e USING (wiki, title)
WHERE n.type = 'new' AND e.type = 'edit' AND n."user" <> e."user"
    AND e.timestamp - n.timestamp BETWEEN 0 AND 300
