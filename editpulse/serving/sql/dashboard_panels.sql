WITH placed AS (
    SELECT source AS panel, place AS rank, * FROM both_layers WHERE place <= 12
    UNION ALL
    SELECT 'merged', row_number() OVER (ORDER BY total DESC, wiki NULLS LAST, source) AS rank, *
    FROM both_layers
    QUALIFY rank <= 20
),
scaled AS (
    SELECT *, max(total) OVER (PARTITION BY panel) AS longest FROM placed
)
SELECT
    panel,
    CAST(rank AS INTEGER) AS rank,
    coalesce(wiki, '') AS wiki,
    if(source = 'speed', 'live', 'history') AS label,
    total AS edits,
    format('{:,}', total) AS edits_text,
    CAST(if(longest > 0, greatest(trunc(total / longest * 100), 1), 1) AS INTEGER) AS bar_percent
FROM scaled
