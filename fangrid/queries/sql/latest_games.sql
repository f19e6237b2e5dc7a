-- Each game's latest complete row among the catalog and the snapshots, still raw.
SELECT *,
    CASE WHEN fetched_at IS NULL THEN 'kept' WHEN bool_or(fetched_at IS NULL) OVER (PARTITION BY appid) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM (FROM games_raw UNION ALL BY NAME FROM game_snapshots)
WHERE name || developer || publisher || price || initialprice || discount || owners || average_forever || average_2weeks
    || median_forever || median_2weeks || ccu || positive || negative IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC NULLS LAST) = 1
