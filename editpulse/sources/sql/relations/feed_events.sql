-- The feed lines that carry an event, with its JSON text and the fields that ingestion publishes.
WITH texts AS (
    SELECT *, trim(line[6:], E' \t\n\f\r' || chr(11)) AS text
    FROM feed_lines
    WHERE starts_with(line, 'data:')
),
objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN text END AS j FROM texts
)
SELECT
    line_id, connection_id, received_at, j,
    if(json_exists(j, 'title'), j ->> 'title', '') AS title,
    if(json_exists(j, 'wiki'), j ->> 'wiki', '') AS wiki,
    if(json_exists(j, 'user'), j ->> 'user', '') AS "user",
    CASE
        WHEN NOT json_exists(j, 'bot') THEN false
        WHEN json_type(j, 'bot') = 'BOOLEAN' THEN (j ->> 'bot') = 'true'
    END AS bot,
    if(json_exists(j, 'type'), j ->> 'type', '') AS type,
    if(json_exists(j, 'namespace'),
       TRY_CAST(regexp_extract(CAST(j -> 'namespace' AS VARCHAR), '^-?\d+$') AS INTEGER),
       -1) AS namespace,
    if(json_exists(j, 'timestamp'),
       TRY_CAST(regexp_extract(CAST(j -> 'timestamp' AS VARCHAR), '^-?\d+$') AS BIGINT),
       0) AS timestamp,
    if(json_exists(j, 'server_name'), j ->> 'server_name', '') AS server_name
FROM objects
WHERE j IS NOT NULL
