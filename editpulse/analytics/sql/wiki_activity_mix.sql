SELECT
    wiki,
    count(*) AS total_edits,
    count(*) FILTER (type = 'edit') AS type_edit,
    count(*) FILTER (type = 'new') AS type_new,
    count(*) FILTER (type = 'log') AS type_log,
    count(*) FILTER (type = 'categorize') AS type_categorize,
    total_edits - type_edit - type_new - type_log - type_categorize AS type_other,
    avg(CAST(bot AS INTEGER)) AS bot_share,
    first("user" ORDER BY of_user DESC, "user") FILTER ("user" <> '') AS top_user,
    max(of_user) FILTER ("user" <> '') / count(*) AS top_user_share
FROM (SELECT *, count(*) OVER (PARTITION BY wiki, "user") AS of_user FROM edits)
GROUP BY wiki
