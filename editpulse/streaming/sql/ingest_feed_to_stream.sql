SELECT
    line_id,
    coalesce(nullif(wiki, ''), 'unknown') AS partition_key,
    title, wiki, "user", bot, type, namespace, timestamp, server_name,
    CAST(to_json(struct_pack(
        title, wiki, "user", bot, type, namespace, timestamp, server_name
    )) AS VARCHAR) AS data
FROM feed_events
