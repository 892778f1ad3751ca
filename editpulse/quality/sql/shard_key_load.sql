WITH hourly AS (
    SELECT *, to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS hour_start
    FROM stream_records
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY shard, epoch_us(arrived_at) // 1000000) AS in_second,
        count(*) OVER (PARTITION BY shard, hour_start, partition_key) AS of_key,
        count(*) OVER (PARTITION BY hour_start) AS in_hour
    FROM hourly
)
SELECT
    shard, hour_start,
    count(*) AS records,
    CAST(sum(octet_length(data)) AS BIGINT) AS payload_bytes,
    max(in_second) AS peak_per_second,
    first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
    max(of_key) / count(*) AS top_key_share,
    count(*) / max(in_hour) AS shard_share
FROM counted
GROUP BY ALL
