SELECT
    wiki, title,
    to_timestamp(min(timestamp) OVER page) AS first_edit,
    to_timestamp(timestamp) AS last_edit,
    "user" AS last_user,
    type AS last_type,
    sequence_number AS last_sequence_number,
    count(*) OVER page AS edit_count
FROM timed_records
WHERE wiki <> '' AND title <> ''
WINDOW page AS (PARTITION BY wiki, title)
QUALIFY row_number() OVER (page ORDER BY timestamp DESC, sequence_number DESC) = 1
