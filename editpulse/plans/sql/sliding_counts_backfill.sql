SELECT
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki,
    count(*) AS edit_count
FROM edit_windows
GROUP BY start, wiki
