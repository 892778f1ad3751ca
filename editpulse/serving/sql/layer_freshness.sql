WITH layers (layer, row_count, newest_at) AS (
    SELECT 'feed_lines', count(*), max(received_at) FROM feed_lines
    UNION ALL SELECT 'stream_records', count(*), max(arrived_at) FROM stream_records
    UNION ALL SELECT 'raw_files', count(*), max(delivered_at) FROM raw_files
    UNION ALL SELECT 'edits', count(*), max(arrived_at) FROM edits
    UNION ALL SELECT 'speed_epochs', count(*), max(written_at) FROM speed_epochs
)
SELECT
    *,
    epoch_us(max(newest_at) OVER ()) // 1000000 - epoch_us(newest_at) // 1000000 AS seconds_behind,
    CASE WHEN row_count = 0 THEN 'empty' WHEN seconds_behind > 180 THEN 'behind' ELSE 'ok' END
        AS status
FROM layers
