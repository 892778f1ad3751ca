WITH hours AS (
    SELECT
        to_timestamp(timestamp // 3600 * 3600) AS hour_start,
        count(*) AS total,
        count(*) FILTER (bot) AS bot_edits,
        count(DISTINCT nullif(wiki, '')) AS active_wikis
    FROM timed_edits
    GROUP BY ALL
)
SELECT
    hour_start,
    strftime(clock, '%d %b %Y %H:%M') AS local_label,
    strftime(clock, '%d %B %Y') AS local_day,
    CAST((epoch(clock) - epoch(hour_start)) / 60 AS INTEGER) AS offset_minutes,
    total AS edits,
    bot_edits, active_wikis,
    CAST(sum(total) OVER (PARTITION BY CAST(clock AS DATE) ORDER BY hour_start) AS BIGINT)
        AS day_edits_so_far
FROM (SELECT *, timezone('Europe/Dublin', hour_start) AS clock FROM hours)
