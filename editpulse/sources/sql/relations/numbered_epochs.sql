-- Every row of the epoch folders with the number in its path.
SELECT *, TRY_CAST(regexp_extract(file_path, 'epoch-(\d+)', 1) AS BIGINT) AS epoch
FROM speed_epochs
