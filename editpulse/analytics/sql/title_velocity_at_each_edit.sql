WITH counted AS (
    SELECT
        *,
        count(*) OVER (page RANGE BETWEEN 299 PRECEDING AND CURRENT ROW) AS recent_edits,
        count(*) OVER (page RANGE BETWEEN UNBOUNDED PRECEDING AND 300 PRECEDING) AS earlier_edits,
        timestamp - min(timestamp) OVER page AS age
    FROM (SELECT DISTINCT * FROM timed_edits WHERE wiki <> '' AND title <> '')
    WINDOW page AS (PARTITION BY wiki, title ORDER BY timestamp)
)
SELECT
    record_id, wiki, title,
    to_timestamp(timestamp) AS event_time,
    recent_edits, earlier_edits,
    CASE WHEN earlier_edits > 0
        THEN (recent_edits / 300) / ((earlier_edits + recent_edits) / age)
    END AS ratio
FROM counted
