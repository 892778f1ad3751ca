SELECT
    CAST(grouping(wiki, type, bot, namespace) AS INTEGER) AS level,
    wiki, type, bot, namespace,
    count(*) AS total_edits,
    count(DISTINCT nullif("user", '')) AS editors
FROM edits
GROUP BY CUBE (wiki, type, bot, namespace)
HAVING count(*) > 0
