WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY wiki) AS editors
    FROM (SELECT DISTINCT wiki, "user" FROM edits WHERE wiki <> '' AND "user" <> '' AND NOT bot)
)
SELECT
    a.wiki,
    CAST(row_number() OVER (PARTITION BY a.wiki ORDER BY count(*) DESC, b.wiki) AS INTEGER) AS rank,
    b.wiki AS other_wiki,
    count(*) AS shared_editors,
    count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members a JOIN members b ON a."user" = b."user" AND a.wiki <> b.wiki
GROUP BY a.wiki, b.wiki, a.editors, b.editors
QUALIFY rank <= 5
