WITH gaps AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS gap_start, arrived_at AS gap_end
    FROM edits
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 60000000
),
made AS (
    SELECT CAST(timestamp AS HUGEINT) * 1000000 AS micros, arrived_at FROM edits
)
SELECT
    gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds,
    count(*) FILTER (arrived_at >= gap_end) AS caught_up,
    max(arrived_at) FILTER (arrived_at >= gap_end) AS caught_up_at
FROM gaps LEFT JOIN made ON micros > epoch_us(gap_start) AND micros < epoch_us(gap_end)
GROUP BY gap_start, gap_end
