SELECT window_start, window_end, wiki, edit_count, written_at
FROM speed_epochs
QUALIFY row_number() OVER (
    PARTITION BY window_start, wiki ORDER BY written_at DESC, edit_count DESC, window_end DESC
) = 1
