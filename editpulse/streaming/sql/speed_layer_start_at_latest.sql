WITH started AS (
    SELECT to_timestamp(epoch_us(max(arrived_at)) // 60000000 * 60 - 3600) AS moment
    FROM stream_records
)
SELECT
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki,
    count(*) AS edit_count,
    to_timestamp(start) < (FROM started) AS partial
FROM record_windows
WHERE arrived_at >= (FROM started)
GROUP BY start, wiki
