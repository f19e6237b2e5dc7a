WITH fandoms AS {{keyed_fandoms}}
SELECT appid, name_norm, fandom_name, tag_norm, levenshtein(name_norm, tag_norm)::INT AS distance, fic_count
FROM {{keyed_games}} JOIN fandoms ON length(tag_norm) BETWEEN length(name_norm) - 2 AND length(name_norm) + 2
WHERE length(name_norm) >= 8 AND name_norm NOT IN (SELECT tag_norm FROM fandoms) AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY distance, fic_count DESC, fandom_name) = 1
