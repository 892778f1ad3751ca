WITH began AS (
    SELECT epoch_us(min(arrived_at)) // 60000000 * 60 AS second FROM stream_records
),
baseline AS (
    SELECT
        wiki, title,
        count(*) AS history_edits,
        300 * count(*) / ((FROM began) - (SELECT min(timestamp) FROM edits WHERE timestamp > 0))
            AS expected
    FROM edits
    WHERE timestamp > 0 AND timestamp < (FROM began)
    GROUP BY wiki, title
),
counts AS (
    SELECT start, wiki, title, count(*) AS edit_count
    FROM record_windows
    WHERE wiki <> '' AND title <> ''
    GROUP BY ALL
)
SELECT
    to_timestamp(start) AS window_start, wiki, title, edit_count,
    coalesce(history_edits, 0) AS history_edits,
    coalesce(expected, 0) AS expected
FROM counts LEFT JOIN baseline USING (wiki, title)
WHERE edit_count >= 5 AND edit_count >= 100 * coalesce(expected, 0)
