WITH names AS (
    SELECT wiki, regexp_extract(
        translate(
            trim(server_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ),
        '^([^.]+)\.([^.]+)\.[^.]+$',
        ['language', 'family']
    ) AS labels
    FROM edits
),
levels AS (
    SELECT
        coalesce(nullif(labels.family, ''), 'unknown') AS family,
        coalesce(nullif(labels.language, ''), 'unknown') AS language,
        count(*) AS total_edits,
        count(DISTINCT nullif(wiki, '')) AS wikis
    FROM names
    GROUP BY ROLLUP (1, 2)
)
SELECT
    CASE WHEN family IS NULL THEN 'all' WHEN language IS NULL THEN 'family' ELSE 'language' END
        AS level,
    *,
    CASE
        WHEN family IS NULL THEN 1
        WHEN language IS NULL THEN total_edits / max(total_edits) OVER ()
        ELSE total_edits / max(total_edits) OVER (PARTITION BY family)
    END AS parent_share
FROM levels
