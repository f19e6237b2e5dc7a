SELECT fandom_name, tag_norm, fic_count, rank() OVER (ORDER BY fic_count DESC) AS place
FROM {{keyed_fandoms}}
WHERE contains(lower(fandom_name), '(video game')
    AND (tag_norm = '' OR tag_norm NOT IN (SELECT name_norm FROM {{keyed_games}}))
