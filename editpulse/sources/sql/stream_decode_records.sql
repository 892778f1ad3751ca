SELECT
    sequence_number, readable, title, wiki, "user", bot, type, namespace, timestamp, server_name,
    CASE WHEN timestamp BETWEEN 1 AND 4000000000 THEN to_timestamp(timestamp) END AS event_time
FROM decoded_records
