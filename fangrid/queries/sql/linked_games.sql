SELECT *, count(*) OVER (PARTITION BY appid) AS candidate_count,
    average_forever / fic_count AS avg_per_tag, median_forever / fic_count AS med_per_tag,
    ccu / fic_count AS ccu_per_tag
FROM {{keyed_games}} JOIN {{keyed_fandoms}} ON name_norm = tag_norm
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fic_count DESC, fandom_name) = 1
