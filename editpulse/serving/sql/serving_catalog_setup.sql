SELECT
    table_name,
    count(total) AS row_count,
    CAST(coalesce(sum(total), 0) AS BIGINT) AS count_sum
FROM unnest(['domain_counts', 'type_counts', 'bot_counts', 'wiki_type_counts', 'speed_counts'])
    AS names (table_name)
LEFT JOIN (
    SELECT 'domain_counts' AS table_name, count(*) AS total FROM edits GROUP BY wiki
    UNION ALL SELECT 'type_counts', count(*) FROM edits GROUP BY type
    UNION ALL SELECT 'bot_counts', count(*) FROM edits GROUP BY bot
    UNION ALL SELECT 'wiki_type_counts', count(*) FROM edits GROUP BY wiki, type
    UNION ALL SELECT 'speed_counts', edit_count FROM speed_epochs
) USING (table_name)
GROUP BY table_name
