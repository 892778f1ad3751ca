SELECT
    wiki,
    CAST(row_number() OVER by_edits AS INTEGER) AS rank,
    title,
    count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits,
    count(*) / sum(count(*)) OVER (PARTITION BY wiki) AS share,
    sum(count(*)) OVER by_edits / sum(count(*)) OVER (PARTITION BY wiki) AS running_share
FROM edits
WHERE wiki <> '' AND title <> '' AND namespace = 0
GROUP BY wiki, title
WINDOW by_edits AS (PARTITION BY wiki ORDER BY count(*) DESC, title)
QUALIFY rank <= 15
