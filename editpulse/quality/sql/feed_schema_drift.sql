WITH entries AS (
    SELECT
        line_id, received_at,
        unnest(json_keys(j)) AS field,
        unnest(CAST(json_extract(j, '$.*') AS VARCHAR[])) AS text,
        unnest(json_type(j, '$.*')) AS json_kind,
        generate_subscripts(json_keys(j), 1) AS position
    FROM feed_events
),
last_entries AS (
    SELECT * FROM entries QUALIFY position = max(position) OVER (PARTITION BY line_id, field)
)
SELECT
    field,
    CASE
        WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(json_kind)
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
        ELSE 'float'
    END AS kind,
    count(*) AS events,
    count(*) / (SELECT count(*) FROM feed_events) AS share,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    field IN ('title', 'wiki', 'user', 'bot', 'type', 'namespace', 'timestamp', 'server_name')
        AS kept
FROM last_entries
GROUP BY field, kind
