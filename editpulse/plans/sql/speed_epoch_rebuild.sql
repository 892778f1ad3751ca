SELECT
    epoch,
    to_timestamp(start) AS window_start,
    to_timestamp(start + 300) AS window_end,
    wiki,
    CAST(sum(count(*)) OVER (PARTITION BY start, wiki ORDER BY epoch) AS BIGINT) AS edit_count
FROM (
    SELECT
        *,
        epoch_us(arrived_at) // 60000000
            - (SELECT epoch_us(min(arrived_at)) // 60000000 FROM stream_records) AS epoch
    FROM record_windows
)
GROUP BY epoch, start, wiki
