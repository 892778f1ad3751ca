WITH listed AS (
    SELECT
        start, wiki, title,
        count(*) AS edit_count,
        CAST(row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, wiki, title) AS INTEGER)
            AS rank
    FROM edit_windows
    WHERE wiki <> '' AND title <> ''
    GROUP BY start, wiki, title
    QUALIFY rank <= 15
)
SELECT
    to_timestamp(l.start) AS window_start,
    l.rank, l.wiki, l.title, l.edit_count,
    p.rank AS previous_rank
FROM listed l
LEFT JOIN listed p ON p.wiki = l.wiki AND p.title = l.title AND p.start = l.start - 60
