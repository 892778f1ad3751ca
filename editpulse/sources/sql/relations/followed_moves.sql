-- Every rename of the feed, with the title at the end of its chain.
WITH RECURSIVE moves AS (
    SELECT
        j ->> '$.meta.id' AS event_id,
        wiki, title,
        j ->> '$.log_params.target' AS target,
        timestamp
    FROM feed_events
    WHERE (j ->> 'log_type') = 'move' AND timestamp > 0
        AND json_type(j, ['$.meta.id', '$.wiki', '$.title', '$.log_params.target'])
            = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
        AND '' NOT IN (event_id, wiki, title, target)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1
),
steps AS (
    SELECT m.event_id, m.target, first(s.event_id ORDER BY s.timestamp, s.event_id) AS successor
    FROM moves m
    LEFT JOIN moves s ON s.wiki = m.wiki AND s.title = m.target
        AND (s.timestamp, s.event_id) > (m.timestamp, m.event_id)
    GROUP BY ALL
),
walks AS (
    SELECT event_id, target AS final_title, successor, 1 AS hops FROM steps
    UNION ALL
    SELECT w.event_id, s.target, s.successor, hops + 1
    FROM walks w JOIN steps s ON s.event_id = w.successor
)
SELECT event_id, wiki, title, target, timestamp, final_title, hops
FROM moves JOIN walks USING (event_id)
WHERE successor IS NULL
