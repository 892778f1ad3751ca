WITH daily AS (
    SELECT wiki, arrival_date AS day, count(*) AS total FROM dated_edits GROUP BY ALL
),
ranked AS (
    SELECT
        arrival_date, wiki,
        CAST(coalesce(sum(total) FILTER (day = arrival_date), 0) AS BIGINT) AS day_edits,
        CAST(sum(total) AS BIGINT) AS total_edits,
        rank() OVER (PARTITION BY arrival_date ORDER BY sum(total) DESC) AS rank
    FROM (SELECT DISTINCT arrival_date FROM dated_edits) JOIN daily ON day <= arrival_date
    GROUP BY arrival_date, wiki
)
SELECT *, lag(rank) OVER (PARTITION BY wiki ORDER BY arrival_date) - rank AS rank_change
FROM ranked
