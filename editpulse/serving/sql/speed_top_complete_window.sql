SELECT
    CAST(row_number() OVER (ORDER BY edit_count DESC, w.wiki NULLS LAST) AS INTEGER) AS rank,
    w.wiki, window_end, edit_count,
    coalesce(total, 0) AS epoch_sum
FROM live_window w
LEFT JOIN both_layers b ON source = 'speed' AND w.wiki IS NOT DISTINCT FROM b.wiki
QUALIFY rank <= 15
