WITH numbered AS (
    SELECT row_number() OVER () AS number, wiki, title, timestamp FROM timed_edits
),
changes AS (
    SELECT wiki, title, timestamp, event_id, false AS arrives, final_title FROM followed_moves
    UNION ALL
    SELECT wiki, target, timestamp, event_id, true, NULL FROM followed_moves
),
carried AS (
    SELECT
        e.wiki,
        e.title AS edited_title,
        if(c.event_id IS NULL, e.title, c.final_title) AS title
    FROM numbered e
    LEFT JOIN changes c ON c.wiki = e.wiki AND c.title = e.title
        AND c.timestamp - CAST(c.arrives AS INTEGER) >= e.timestamp
    QUALIFY row_number() OVER (PARTITION BY e.number ORDER BY c.timestamp, c.event_id, arrives) = 1
),
ends AS (
    SELECT wiki, final_title AS title, count(*) AS moves FROM followed_moves GROUP BY ALL
)
SELECT
    wiki, title, moves,
    count(edited_title) AS total_edits,
    count(*) FILTER (edited_title <> title) AS inherited_edits
FROM ends LEFT JOIN carried USING (wiki, title)
GROUP BY wiki, title, moves
