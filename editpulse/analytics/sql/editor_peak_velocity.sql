SELECT
    "user",
    count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits,
    count(DISTINCT nullif(wiki, '')) AS wikis,
    max(recent) AS peak_edits,
    to_timestamp(first(timestamp ORDER BY recent DESC, timestamp)) AS peak_at,
    rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY "user" ORDER BY timestamp RANGE BETWEEN 299 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM (SELECT DISTINCT * FROM timed_edits WHERE "user" <> '')
)
GROUP BY "user"
