WITH stopped AS (
    SELECT to_timestamp(epoch_us(max(arrived_at)) // 60000000 * 60 - 3600) AS moment
    FROM stream_records
),
watermark AS (
    SELECT max(timestamp) - 30 AS second FROM timed_records WHERE arrived_at < (FROM stopped)
),
judged AS (
    SELECT
        start, wiki,
        arrived_at >= (FROM stopped) AND coalesce(start + 300 <= (FROM watermark), false) AS late
    FROM record_windows
)
SELECT
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki,
    count(*) FILTER (NOT late) AS live_edits,
    count(*) AS recounted_edits,
    count(*) FILTER (late) AS missing_edits
FROM judged
GROUP BY start, wiki
HAVING missing_edits > 0
