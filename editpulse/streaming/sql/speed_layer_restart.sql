WITH stopped AS (
    SELECT to_timestamp(epoch_us(max(arrived_at)) // 60000000 * 60 - 3600) AS moment
    FROM stream_records
),
watermark AS (
    SELECT max(timestamp) - 30 AS second FROM timed_records WHERE arrived_at < (FROM stopped)
)
SELECT
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki,
    count(*) AS edit_count
FROM record_windows
WHERE arrived_at < (FROM stopped) OR coalesce(start + 300 > (FROM watermark), true)
GROUP BY start, wiki
