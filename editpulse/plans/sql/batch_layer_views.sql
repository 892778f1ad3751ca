SELECT
    CASE grouping(wiki, type, bot)
        WHEN 3 THEN 'domain_counts'
        WHEN 5 THEN 'type_counts'
        WHEN 6 THEN 'bot_counts'
        WHEN 1 THEN 'wiki_type_counts'
        ELSE 'total'
    END AS view_name,
    wiki, type, bot,
    count(*) AS total_edits
FROM raw_pieces
GROUP BY GROUPING SETS ((wiki), (type), (bot), (wiki, type), ())
