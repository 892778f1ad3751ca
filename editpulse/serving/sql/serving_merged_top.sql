SELECT
    CAST(row_number() OVER (ORDER BY total_edits DESC, wiki NULLS LAST, source) AS INTEGER) AS rank,
    *
FROM (
    SELECT wiki, count(*) AS total_edits, 'batch' AS source FROM edits GROUP BY wiki
    UNION ALL
    SELECT wiki, CAST(sum(edit_count) AS BIGINT), 'speed'
    FROM numbered_epochs
    WHERE epoch = 71
    GROUP BY wiki
)
QUALIFY rank <= 20
