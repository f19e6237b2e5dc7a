WITH games AS {{keyed_games}}, fandoms AS {{keyed_fandoms}},
pairs AS (
    SELECT 'exact' AS strategy, appid, fandom_name FROM games JOIN fandoms ON name = fandom_name
    UNION SELECT 'lower_case', appid, fandom_name FROM games JOIN fandoms ON lower(name) = lower(fandom_name)
    UNION SELECT 'normalized', appid, fandom_name FROM games JOIN fandoms ON name_norm = tag_norm
    UNION SELECT unnest(['normalized_non_empty', 'full_or_main']), appid, fandom_name
        FROM games JOIN fandoms ON name_norm = tag_norm AND name_norm <> ''
    UNION SELECT 'full_or_main', appid, fandom_name
        FROM games JOIN fandoms ON game_main = fandom_main AND game_main <> ''
)
SELECT strategy, count(appid) AS pair_count, count(DISTINCT appid) AS matched_games,
    count(DISTINCT fandom_name) AS matched_fandoms,
    count(DISTINCT appid) / (SELECT nullif(count(*), 0) FROM games) AS match_rate
FROM (SELECT unnest(['exact', 'lower_case', 'normalized', 'normalized_non_empty', 'full_or_main']) AS strategy)
LEFT JOIN pairs USING (strategy)
GROUP BY strategy
