WITH cells AS (
    SELECT arrival_date, unnest([
        {'field': 'title', 'is_default': title = '', 'is_suspect': title <> trim(title, ' ')},
        ('wiki', wiki = '', wiki <> trim(wiki, ' ')),
        ('user', "user" = '', "user" <> trim("user", ' ')),
        ('bot', NOT bot, false),
        ('type', type = '', type <> trim(type, ' ')),
        ('namespace', namespace = -1, namespace < -1),
        ('timestamp', timestamp = 0, timestamp NOT BETWEEN 0 AND 4000000000),
        ('server_name', server_name = '', server_name <> trim(server_name, ' '))
    ], recursive := true)
    FROM dated_edits
)
SELECT
    arrival_date, field,
    count(*) AS row_count,
    count(*) FILTER (is_default IS NULL) AS nulls,
    count(*) FILTER (is_default) AS defaults,
    count(*) FILTER (is_suspect) AS suspect,
    count(*) FILTER (NOT is_default) / count(*) AS filled_share
FROM cells
GROUP BY ALL
