SELECT
    (SELECT coalesce(max(epoch), 0) FROM numbered_epochs) AS latest_epoch,
    max(wiki) FILTER (source = 'speed' AND place = 1) AS hottest_wiki,
    max(total) FILTER (source = 'speed') AS hottest_edits,
    count(*) FILTER (source = 'speed') AS active_wikis,
    count(*) FILTER (source = 'speed' AND place <= 15) AS active_wikis_shown,
    (SELECT count(*) FROM edits) AS total_edits,
    CAST(coalesce(sum(total) FILTER (source = 'batch' AND place <= 15), 0) AS BIGINT)
        AS total_edits_shown,
    (
        SELECT strftime(timezone('Europe/Dublin', max(written_at)), '%d %b %Y %H:%M')
        FROM numbered_epochs
        WHERE epoch = (SELECT max(epoch) FROM numbered_epochs)
    ) AS updated_local
FROM both_layers
