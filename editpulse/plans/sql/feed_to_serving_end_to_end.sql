WITH latest AS (
    SELECT epoch_us(max(received_at)) // 60000000 * 60 AS second FROM feed_lines
)
SELECT *, row_number() OVER (ORDER BY total_edits DESC, wiki NULLS LAST, source) AS rank
FROM (
    SELECT 'batch' AS source, wiki, count(*) AS total_edits FROM feed_events GROUP BY wiki
    UNION ALL
    SELECT 'speed', wiki, count(*)
    FROM feed_events
    WHERE timestamp >= (FROM latest) - 300 AND timestamp < (FROM latest)
    GROUP BY wiki
)
