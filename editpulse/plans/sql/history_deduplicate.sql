SELECT *, count(*) OVER event AS copies, count(DISTINCT record_id) OVER event AS sends
FROM edits
WHERE coalesce(title, wiki, "user", type, server_name) IS NOT NULL
    OR bot IS NOT NULL OR namespace IS NOT NULL OR timestamp IS NOT NULL
WINDOW event AS (PARTITION BY title, wiki, "user", bot, type, namespace, timestamp, server_name)
QUALIFY row_number() OVER (event ORDER BY arrived_at, record_id) = 1
