-- Each wiki's current count in the newest window that had ended at the last write.
SELECT wiki, window_end, edit_count
FROM speed_epochs
WHERE window_end = (
    SELECT max(window_end)
    FROM speed_epochs
    WHERE window_end <= (SELECT max(written_at) FROM speed_epochs)
)
QUALIFY row_number() OVER (PARTITION BY wiki ORDER BY written_at DESC, edit_count DESC) = 1
