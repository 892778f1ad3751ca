WITH cut AS (
    SELECT to_timestamp(epoch_us(max(arrived_at)) // 3600000000 * 3600) AS moment
    FROM stream_records
)
SELECT
    wiki,
    count(*) FILTER (is_batch) AS batch_edits,
    count(*) FILTER (NOT is_batch) AS speed_edits,
    count(*) AS total_edits,
    (FROM cut) AS cutoff
FROM (
    SELECT wiki, true AS is_batch FROM edits WHERE arrived_at < (FROM cut)
    UNION ALL
    SELECT wiki, false FROM decoded_records WHERE arrived_at >= (FROM cut)
)
GROUP BY wiki
