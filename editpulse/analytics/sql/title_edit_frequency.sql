WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY wiki, title ORDER BY timestamp) AS gap
    FROM timed_edits
    WHERE wiki <> '' AND title <> ''
)
SELECT
    wiki, title,
    count(*) AS total_edits,
    count(DISTINCT nullif("user", '')) AS editors,
    count(DISTINCT event_date) AS active_days,
    to_timestamp(min(timestamp)) AS first_edit,
    to_timestamp(max(timestamp)) AS last_edit,
    count(*) / (SELECT nullif(max(timestamp) - min(timestamp), 0) / 60 FROM pauses)
        AS edits_per_minute,
    median(CAST(gap AS DOUBLE)) AS median_gap_seconds
FROM pauses
GROUP BY wiki, title
