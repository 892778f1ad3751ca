SELECT
    to_timestamp(start) AS window_start,
    title,
    count(*) AS wikis,
    CAST(sum(total) AS BIGINT) AS edit_count,
    first(wiki ORDER BY earliest, wiki) AS first_wiki,
    list(earliest ORDER BY earliest)[2] - min(earliest) AS spread_seconds
FROM (
    SELECT start, title, wiki, count(*) AS total, min(timestamp) AS earliest
    FROM edit_windows
    WHERE wiki <> '' AND title <> ''
    GROUP BY ALL
)
GROUP BY start, title
HAVING count(*) >= 2
