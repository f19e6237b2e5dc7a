WITH games AS {{keyed_games}}, fandoms AS {{keyed_fandoms}}
SELECT appid, tag_norm, fandom_name, fic_count, CASE WHEN name_norm = tag_norm THEN 'full' ELSE 'main' END AS match_kind
FROM (
    FROM games JOIN fandoms ON name_norm = tag_norm AND name_norm <> ''
    UNION ALL
    FROM games JOIN fandoms ON game_main = fandom_main AND game_main <> ''
)
QUALIFY row_number() OVER (PARTITION BY appid, tag_norm ORDER BY fic_count DESC, fandom_name) = 1
