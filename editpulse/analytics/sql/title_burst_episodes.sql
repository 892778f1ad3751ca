WITH hot AS (
    SELECT
        wiki, title, start,
        count(*) AS total,
        start - 60 * row_number() OVER (PARTITION BY wiki, title ORDER BY start) AS run
    FROM edit_windows
    WHERE wiki <> '' AND title <> ''
    GROUP BY wiki, title, start
    HAVING count(*) >= 5
)
SELECT
    wiki, title,
    to_timestamp(min(start)) AS episode_start,
    to_timestamp(max(start) + 300) AS episode_end,
    count(*) AS hot_windows,
    max(total) AS peak_edits,
    to_timestamp(first(start ORDER BY total DESC, start)) AS peak_start
FROM hot
GROUP BY wiki, title, run
