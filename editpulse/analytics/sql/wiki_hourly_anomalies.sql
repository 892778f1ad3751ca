WITH hourly AS (
    SELECT wiki, timestamp // 3600 * 3600 AS hour, count(*) AS total FROM timed_edits GROUP BY ALL
),
scored AS (
    SELECT DISTINCT wiki, hour
    FROM (SELECT wiki, hour + 86400 * unnest(range(8)) AS hour FROM hourly)
    WHERE (hour - 7 * 86400) * 1000000 >= (SELECT epoch_us(min(arrived_at)) FROM edits)
        AND (hour + 3600) * 1000000 <= (SELECT epoch_us(max(arrived_at)) FROM edits)
),
compared AS (
    SELECT s.wiki, s.hour, days_ago, coalesce(total, 0) AS total
    FROM (SELECT *, unnest(range(8)) AS days_ago FROM scored) s
    LEFT JOIN hourly h
        ON h.wiki IS NOT DISTINCT FROM s.wiki AND h.hour = s.hour - 86400 * days_ago
)
SELECT
    wiki,
    to_timestamp(hour) AS hour_start,
    max(total) FILTER (days_ago = 0) AS edits,
    avg(total) FILTER (days_ago > 0) AS baseline_mean,
    stddev_pop(total) FILTER (days_ago > 0) AS baseline_sd,
    (edits - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM compared
GROUP BY wiki, hour
