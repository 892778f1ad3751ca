WITH rated AS (
    SELECT
        epoch_us(arrived_at) // 1000000 AS second,
        count(*) OVER (PARTITION BY epoch_us(arrived_at) // 1000000) AS rate,
        CASE WHEN timestamp BETWEEN 1 AND 4000000000
            THEN (epoch_us(arrived_at) - timestamp * 1000000) / 1000000
        END AS delay
    FROM edits
)
SELECT
    list_max([bound FOR bound IN [0, 5, 20, 50, 100, 200] IF bound <= rate]) AS rate_band,
    count(DISTINCT second) AS seconds,
    count(*) AS records,
    avg(delay) AS mean_lag,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_lag,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_lag,
    count(*) FILTER (delay > 60) AS over_trigger
FROM rated
GROUP BY rate_band
