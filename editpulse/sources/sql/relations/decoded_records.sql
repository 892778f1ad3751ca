-- Every stream record with the edit fields of its payload.
WITH texts AS (
    SELECT *, TRY(decode(data)) AS text FROM stream_records
),
objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN text END AS j FROM texts
)
SELECT
    sequence_number, partition_key, arrived_at,
    j IS NOT NULL AS readable,
    j ->> 'title' AS title,
    j ->> 'wiki' AS wiki,
    j ->> 'user' AS "user",
    CASE WHEN json_type(j, 'bot') = 'BOOLEAN' THEN (j ->> 'bot') = 'true' END AS bot,
    j ->> 'type' AS type,
    TRY_CAST(regexp_extract(CAST(j -> 'namespace' AS VARCHAR), '^-?\d+$') AS INTEGER) AS namespace,
    TRY_CAST(regexp_extract(CAST(j -> 'timestamp' AS VARCHAR), '^-?\d+$') AS BIGINT) AS timestamp,
    j ->> 'server_name' AS server_name
FROM objects
