WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY "user" ORDER BY timestamp) AS pause
    FROM timed_records
    WHERE "user" <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY "user" ORDER BY timestamp) AS run
    FROM pauses
)
SELECT
    "user",
    to_timestamp(min(timestamp)) AS first_edit,
    to_timestamp(max(timestamp)) AS last_edit,
    count(*) AS edit_count,
    count(*) FILTER (bot) AS bot_edits,
    count(DISTINCT nullif(wiki, '')) AS wikis
FROM numbered
GROUP BY "user", run
HAVING max(timestamp) + 1800 <= (SELECT max(timestamp) - 30 FROM pauses)
