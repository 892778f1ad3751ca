SELECT
    partition_key,
    arrived_at AS silent_from,
    lead(arrived_at) OVER in_time AS resumed_at,
    CAST(sum(count(*)) OVER in_time AS BIGINT) AS records_before
FROM stream_records
GROUP BY partition_key, arrived_at
WINDOW in_time AS (PARTITION BY partition_key ORDER BY arrived_at)
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM stream_records)))
    - epoch_us(silent_from) > 300000000
