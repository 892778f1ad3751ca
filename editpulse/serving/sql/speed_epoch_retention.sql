SELECT file_path,
       count(*) AS row_count,
       count(*) FILTER (place = 1 AND window_end > cutoff) AS live_rows,
       count(*) FILTER (place = 1 AND window_end <= cutoff) AS archived_rows,
       CASE WHEN live_rows > 0 OR bool_or(epoch = served) THEN 'kept' ELSE 'removed' END AS action
FROM (
    SELECT *,
           date_trunc('hour', max(written_at) OVER ()) AS cutoff,
           max(epoch) OVER () AS served,
           row_number() OVER (
               PARTITION BY window_start, wiki
               ORDER BY written_at DESC, edit_count DESC, window_end DESC, file_path
           ) AS place
    FROM numbered_epochs
)
GROUP BY file_path
