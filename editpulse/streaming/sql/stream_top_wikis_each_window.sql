SELECT
    to_timestamp(start) AS window_start,
    CAST(row_number() OVER (w ORDER BY edit_count DESC, wiki NULLS LAST) AS INTEGER) AS rank,
    wiki, edit_count,
    CAST(sum(edit_count) OVER w AS BIGINT) AS window_edits,
    count(*) OVER w AS active_wikis
FROM (SELECT start, wiki, count(*) AS edit_count FROM record_windows GROUP BY ALL)
WINDOW w AS (PARTITION BY start)
QUALIFY rank <= 15
