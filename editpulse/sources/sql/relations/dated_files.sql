-- Every raw file with the date that its folders name, if that is a valid one.
SELECT
    file_path, delivered_at, body,
    TRY_CAST(concat_ws('-', part.y, part.m, part.d) AS DATE) AS folder_date
FROM (
    SELECT *, regexp_extract(
        file_path, '(?:^|/)year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/', ['y', 'm', 'd']
    ) AS part
    FROM raw_files
)
