WITH events AS (
    SELECT
        line_id,
        (j ->> '$.meta.id') IS NOT NULL AND row_number() OVER (
            PARTITION BY j ->> '$.meta.id' ORDER BY received_at, line_id
        ) > 1 AS is_replay
    FROM feed_events
)
SELECT
    connection_id,
    min(received_at) AS opened_at,
    max(received_at) AS closed_at,
    count(*) AS lines,
    count(*) FILTER (NOT starts_with(line, 'data:')) AS ignored,
    count(*) FILTER (starts_with(line, 'data:') AND is_replay IS NULL) AS rejected,
    count(is_replay) AS published,
    count(*) FILTER (is_replay) AS replayed
FROM feed_lines LEFT JOIN events USING (line_id)
GROUP BY connection_id
