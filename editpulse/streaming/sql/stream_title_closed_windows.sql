SELECT
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki, title,
    count(*) AS edit_count,
    count(*) FILTER (bot) AS bot_edits
FROM record_windows
WHERE wiki <> '' AND title <> ''
    AND start + 300 <= (
        SELECT max(timestamp) - 30 FROM timed_records WHERE wiki <> '' AND title <> ''
    )
GROUP BY start, wiki, title
