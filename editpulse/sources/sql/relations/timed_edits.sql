-- The history rows with a plausible event time, and its UTC date.
SELECT *, DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS event_date
FROM edits
WHERE timestamp BETWEEN 1 AND 4000000000
