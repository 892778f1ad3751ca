WITH per_file AS (
    SELECT
        folder_date,
        strlen(body) AS bytes,
        coalesce(found, 0) AS found,
        coalesce(broken, 0) AS broken,
        len([l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\s\v]')]) AS lines,
        row_number() OVER (PARTITION BY body ORDER BY delivered_at, file_path) AS copy_number
    FROM dated_files
    LEFT JOIN (
        SELECT file_path, count(*) AS found, count(*) FILTER (NOT readable) AS broken
        FROM raw_pieces
        GROUP BY file_path
    ) USING (file_path)
)
SELECT
    folder_date,
    count(*) AS files,
    CAST(sum(bytes) AS BIGINT) AS body_bytes,
    CAST(sum(found) AS BIGINT) AS pieces,
    CAST(sum(broken) AS BIGINT) AS broken_pieces,
    CAST(sum(found - lines) AS BIGINT) AS hidden_pieces,
    count(*) FILTER (found = 0) AS empty_files,
    count(*) FILTER (found > 0 AND copy_number > 1) AS repeated_files
FROM per_file
GROUP BY folder_date
