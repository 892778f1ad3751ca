SELECT
    CAST(year(arrival) AS INTEGER) AS year,
    CAST(month(arrival) AS INTEGER) AS month,
    CAST(day(arrival) AS INTEGER) AS day,
    count(*) FILTER (is_line) AS records,
    CAST(coalesce(sum(octet_length(data)) FILTER (is_line), 0) AS BIGINT) AS payload_bytes,
    count(*) FILTER (NOT is_line) AS set_aside
FROM (
    SELECT
        data,
        make_timestamp(epoch_us(arrived_at)) AS arrival,
        coalesce(regexp_full_match(TRY(decode(data)), '[^\r\n]+'), false) AS is_line
    FROM stream_records
)
GROUP BY ALL
