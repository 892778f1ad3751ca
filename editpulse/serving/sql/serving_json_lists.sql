SELECT
    source AS endpoint,
    place AS rank,
    coalesce(wiki, '') AS wiki,
    CAST(total AS VARCHAR) AS edits,
    CAST(json_object(
        'wiki', coalesce(wiki, ''),
        if(source = 'speed', 'edit_count', 'total_edits'), CAST(total AS VARCHAR)
    ) AS VARCHAR) AS json_row
FROM both_layers
WHERE place <= 15
