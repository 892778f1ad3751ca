WITH shares AS (
    SELECT
        coalesce(w.wiki, h.wiki) AS wiki,
        coalesce(edit_count, 0) AS live_edits,
        coalesce(total, 0) AS history_edits,
        live_edits / nullif(sum(live_edits) OVER (), 0) AS live_share,
        history_edits / nullif(sum(history_edits) OVER (), 0) AS history_share
    FROM live_window w
    FULL JOIN (SELECT wiki, count(*) AS total FROM edits GROUP BY wiki) h
        ON w.wiki IS NOT DISTINCT FROM h.wiki
)
SELECT *, live_share / nullif(history_share, 0) AS lift FROM shares
