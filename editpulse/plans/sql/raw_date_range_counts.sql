SELECT folder_date, wiki, count(*) AS total_edits
FROM raw_pieces
WHERE folder_date > (SELECT max(folder_date) - 7 FROM dated_files)
GROUP BY ALL
