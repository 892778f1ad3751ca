WITH folders AS (
    SELECT
        epoch,
        count(DISTINCT file_path) AS files,
        count(DISTINCT written_at) AS generations,
        count(*) AS row_count,
        count(*) - count(DISTINCT (window_start, wiki)) AS surplus_rows,
        min(written_at) AS first_written,
        max(written_at) AS last_written
    FROM numbered_epochs
    WHERE epoch IS NOT NULL
    GROUP BY epoch
)
SELECT
    *,
    EXISTS (FROM folders o WHERE o.epoch < f.epoch AND o.last_written > f.last_written) AS stale,
    (
        SELECT count(*)
        FROM folders o
        WHERE o.epoch <> f.epoch AND starts_with(CAST(o.epoch AS VARCHAR), CAST(f.epoch AS VARCHAR))
    ) AS prefix_matches
FROM folders f
