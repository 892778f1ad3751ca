SELECT line_id, received_at, event_id, wiki, title
FROM (
    SELECT
        *,
        CASE WHEN json_type(j, '$.meta.id') = 'VARCHAR' THEN nullif(j ->> '$.meta.id', '') END
            AS event_id
    FROM feed_events
)
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, line_id) = 1
