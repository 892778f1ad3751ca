SELECT
    wiki, type, bot,
    count(*) FILTER (NOT is_new) AS previous_edits,
    count(*) FILTER (is_new) AS added_edits,
    count(*) AS total_edits,
    CASE
        WHEN previous_edits = 0 THEN 'inserted'
        WHEN added_edits = 0 THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (SELECT *, arrival_date = max(arrival_date) OVER () AS is_new FROM dated_edits)
GROUP BY wiki, type, bot
