WITH sized AS (
    SELECT
        *,
        CASE WHEN json_type(j, '$.meta.id') = 'VARCHAR' THEN nullif(j ->> '$.meta.id', '') END
            AS event_id,
        CAST(j -> '$.length.new' AS VARCHAR) AS new_size,
        coalesce(nullif(CAST(j -> '$.length.old' AS VARCHAR), 'null'), '0') AS old_size,
        TRY_CAST(regexp_extract(new_size, '^\d+$') AS INTEGER)
            - TRY_CAST(regexp_extract(old_size, '^\d+$') AS INTEGER) AS difference
    FROM feed_events
    WHERE json_type(j, ['$.wiki', '$.title']) = ['VARCHAR', 'VARCHAR'] AND '' NOT IN (wiki, title)
),
changes AS (
    SELECT * FROM sized
    WHERE difference IS NOT NULL
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, line_id) = 1
)
SELECT
    wiki, title,
    count(*) AS changes,
    CAST(sum(greatest(difference, 0)) AS BIGINT) AS bytes_added,
    CAST(sum(greatest(-difference, 0)) AS BIGINT) AS bytes_removed,
    CAST(sum(difference) AS BIGINT) AS net_bytes,
    CAST(sum(if(bot, abs(difference), 0)) AS BIGINT) AS bot_bytes
FROM changes
GROUP BY wiki, title
