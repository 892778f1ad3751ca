WITH since AS (
    SELECT epoch_us(max(arrived_at)) // 60000000 * 60 - 300 AS second FROM stream_records
),
recent AS (
    SELECT wiki, title, count(*) AS recent_edits
    FROM decoded_records
    WHERE wiki <> '' AND title <> ''
        AND timestamp >= (FROM since) AND timestamp < (FROM since) + 300
    GROUP BY ALL
),
earlier AS (
    SELECT wiki, title, count(*) AS total
    FROM edits
    WHERE timestamp > 0 AND timestamp < (FROM since)
    GROUP BY ALL
),
minutes AS (
    SELECT ((FROM since) - min(timestamp)) / 60 FROM edits WHERE timestamp > 0
)
SELECT
    wiki, title, recent_edits,
    coalesce(total, 0) AS history_edits,
    recent_edits / 5 AS velocity,
    coalesce(total / (FROM minutes), 0) AS history_rate,
    (recent_edits / 5) / (total / (FROM minutes)) AS ratio,
    rank() OVER (ORDER BY recent_edits DESC) AS rank
FROM recent LEFT JOIN earlier USING (wiki, title)
