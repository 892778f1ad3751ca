SELECT wiki, type, bot, count(*) AS total_edits, max(arrived_at) AS last_arrived_at
FROM decoded_records
GROUP BY ALL
