WITH live_start AS (
    SELECT epoch_us(max(arrived_at)) // 60000000 * 60 - 300 AS start FROM edits
),
past_starts AS (
    SELECT generate_series(epoch_us(min(arrived_at)) // 60000000 * 60, (FROM live_start) - 300, 60)
    FROM edits
),
counts AS (
    SELECT wiki, start, count(*) AS total FROM edit_windows GROUP BY ALL
),
live AS (
    SELECT wiki, total AS live_edits FROM counts WHERE start = (FROM live_start)
),
past AS (
    SELECT g.wiki, coalesce(total, 0) AS total
    FROM (SELECT wiki, unnest((FROM past_starts)) AS start FROM live) g
    LEFT JOIN counts c ON c.wiki IS NOT DISTINCT FROM g.wiki AND c.start = g.start
)
SELECT
    live.wiki, live_edits,
    max(total) AS past_peak,
    avg(total) AS past_mean,
    avg(CAST(total < live_edits AS INTEGER)) AS percentile
FROM live LEFT JOIN past ON past.wiki IS NOT DISTINCT FROM live.wiki
GROUP BY ALL
