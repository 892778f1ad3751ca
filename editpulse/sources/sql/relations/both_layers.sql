-- Per wiki, the all-time count and the sum over the latest epoch, ranked within each source.
SELECT
    *,
    CAST(row_number() OVER (PARTITION BY source ORDER BY total DESC, wiki NULLS LAST) AS INTEGER)
        AS place
FROM (
    SELECT 'batch' AS source, wiki, count(*) AS total FROM edits GROUP BY wiki
    UNION ALL
    SELECT 'speed', wiki, CAST(sum(edit_count) AS BIGINT)
    FROM numbered_epochs
    WHERE epoch = (SELECT max(epoch) FROM numbered_epochs)
    GROUP BY wiki
)
