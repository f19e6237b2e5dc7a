WITH contested AS (
    SELECT tag_norm, count(*) AS fandom_count, first(fandom_name ORDER BY fic_count DESC, fandom_name) AS kept_fandom,
        max(fic_count) AS kept_fic_count, (sum(fic_count) - max(fic_count))::BIGINT AS lost_fic_count
    FROM {{keyed_fandoms}}
    GROUP BY tag_norm
    HAVING count(*) > 1
)
SELECT contested.*, count(appid) AS game_count
FROM contested LEFT JOIN {{keyed_games}} ON name_norm = tag_norm
GROUP BY ALL
