WITH delivered AS (
    SELECT timestamp, epoch_us(arrived_at) // 60000000 AS delivery FROM timed_edits
),
marks AS (
    SELECT
        delivery,
        max(max(timestamp)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM delivered
    GROUP BY delivery
),
trials AS (
    SELECT *, unnest([30, 120, 600, 3600]) AS allowance_seconds
    FROM delivered JOIN marks USING (delivery)
),
losses AS (
    SELECT
        *,
        len([k FOR k IN range(1, 6) IF (timestamp // 60 + k) * 60 <= newest - allowance_seconds])
            AS lost
    FROM trials
)
SELECT
    allowance_seconds,
    DATE '1970-01-01' + CAST(delivery // 1440 AS INTEGER) AS arrival_date,
    count(*) AS records,
    count(*) FILTER (lost = 0) AS fully_counted,
    count(*) FILTER (lost BETWEEN 1 AND 4) AS partly_counted,
    count(*) FILTER (lost = 5) AS dropped,
    CAST(sum(lost) AS BIGINT) AS lost_windows
FROM losses
GROUP BY ALL
