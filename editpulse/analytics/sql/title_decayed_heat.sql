WITH aged AS (
    SELECT
        wiki, title,
        (SELECT epoch_us(max(arrived_at)) // 60000000 * 60 FROM edits) - timestamp AS age
    FROM edits
    WHERE wiki <> '' AND title <> '' AND timestamp > 0
)
SELECT
    wiki, title,
    sum(pow(0.5, age / 300)) AS short_heat,
    sum(pow(0.5, age / 86400)) AS long_heat,
    (short_heat / 300) / (long_heat / 86400) AS momentum
FROM aged
WHERE age > 0
GROUP BY wiki, title
HAVING min(age) <= 3600
