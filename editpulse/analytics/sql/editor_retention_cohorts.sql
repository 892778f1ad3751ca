WITH active AS (
    SELECT "user", event_date, min(event_date) OVER (PARTITION BY "user") AS cohort_date
    FROM timed_edits
    WHERE "user" <> '' AND NOT bot
),
sizes AS (
    SELECT cohort_date, count(DISTINCT "user") AS cohort_size FROM active GROUP BY ALL
)
SELECT
    cohort_date,
    CAST(event_date - cohort_date AS INTEGER) AS days_since,
    count(DISTINCT "user") AS active_editors,
    cohort_size,
    active_editors / cohort_size AS retention
FROM active JOIN sizes USING (cohort_date)
GROUP BY cohort_date, event_date, cohort_size
