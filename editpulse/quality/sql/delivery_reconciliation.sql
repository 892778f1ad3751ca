WITH payloads AS (
    SELECT
        rtrim(TRY(decode(data)), ' ' || chr(13)) AS text,
        min(sequence_number) AS sequence_number,
        arg_min(partition_key, sequence_number) AS partition_key,
        arg_min(arrived_at, sequence_number) AS arrived_at,
        count(*) AS sent
    FROM stream_records
    GROUP BY text
),
found AS (
    SELECT rtrim(piece, ' ' || chr(13)) AS text, count(*) AS copies FROM raw_pieces GROUP BY text
)
SELECT
    sequence_number, partition_key, arrived_at, sent,
    coalesce(copies, 0) AS landed,
    if(landed < sent, 'missing', 'surplus') AS status
FROM payloads LEFT JOIN found USING (text)
WHERE starts_with(text, '{"title":') AND landed <> sent
