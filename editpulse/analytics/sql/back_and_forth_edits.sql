WITH ordered AS (
    SELECT
        *,
        lag("user") OVER page AS other,
        lag("user", 2) OVER page AS before_other,
        timestamp - lag(timestamp) OVER page AS pause
    FROM (
        SELECT DISTINCT *
        FROM timed_edits
        WHERE wiki <> '' AND title <> '' AND "user" <> '' AND type = 'edit' AND NOT bot
    )
    WINDOW page AS (PARTITION BY wiki, title ORDER BY timestamp, record_id)
)
SELECT
    wiki, title,
    least("user", other) AS user_a,
    greatest("user", other) AS user_b,
    count(*) AS comebacks,
    to_timestamp(min(timestamp)) AS first_at,
    to_timestamp(max(timestamp)) AS last_at
FROM ordered
WHERE "user" <> other AND "user" = before_other AND pause <= 300
GROUP BY ALL
HAVING count(*) >= 3
