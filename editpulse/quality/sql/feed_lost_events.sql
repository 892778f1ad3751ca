WITH numbered AS (
    SELECT *, count_if(line = '') OVER (PARTITION BY connection_id ORDER BY line_id) AS message
    FROM feed_lines
),
messages AS (
    SELECT
        last(regexp_replace(line[4:], '^ +| +$', '', 'g') ORDER BY line_id)
            FILTER (starts_with(line, 'id:')) AS message_id,
        min(received_at) AS received_at,
        min(received_at) FILTER (line_id IN (SELECT line_id FROM feed_events)) AS published
    FROM numbered
    WHERE line <> ''
    GROUP BY connection_id, message
)
SELECT
    message_id,
    count(*) AS messages,
    count(*) - count(published) AS failures,
    min(received_at) FILTER (published IS NULL) AS first_failed_at,
    min(published) AS published_at,
    if(published_at IS NULL, 'lost', 'recovered') AS status
FROM messages
WHERE message_id <> ''
GROUP BY message_id
HAVING failures > 0
