-- The pieces of every raw file, numbered, with the edit fields of those that are JSON objects.
WITH cut AS (
    SELECT file_path, folder_date, [
        p FOR p IN string_split(replace(body, '{"title":', chr(10) || '{"title":'), chr(10))
        IF regexp_matches(p, '[^\s\v]')
    ] AS pieces
    FROM dated_files
),
numbered AS (
    SELECT
        file_path, folder_date,
        unnest(pieces) AS piece,
        CAST(generate_subscripts(pieces, 1) AS INTEGER) AS piece_number
    FROM cut
),
objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(piece AS JSON)) = 'OBJECT' THEN piece END AS j
    FROM numbered
)
SELECT
    file_path, piece_number, folder_date, piece,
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
