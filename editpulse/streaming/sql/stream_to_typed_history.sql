SELECT
    sequence_number AS record_id,
    title, wiki, "user", bot, type, namespace, timestamp, server_name, arrived_at
FROM decoded_records
