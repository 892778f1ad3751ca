SELECT
    event_date, wiki,
    count(*) FILTER (NOT is_late) AS published_edits,
    count(*) FILTER (is_late) AS late_edits,
    count(*) AS total_edits,
    max(arrived_at) FILTER (is_late) AS restated_at
FROM (SELECT *, epoch_us(arrived_at) >= epoch_us(event_date + 1) AS is_late FROM timed_edits)
GROUP BY ALL
