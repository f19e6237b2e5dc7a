SELECT 'games_raw' AS stage, count(*) AS row_count FROM games_raw
UNION ALL SELECT 'works_raw', count(*) FROM works_raw
UNION ALL SELECT 'tags_raw', count(*) FROM tags_raw
UNION ALL SELECT 'games_cleaned', count(*) FROM {{clean_games}}
UNION ALL SELECT 'works_cleaned', count(*) FROM {{clean_works}}
UNION ALL SELECT 'tags_cleaned', count(*) FROM {{clean_tags}}
UNION ALL SELECT 'work_tokens', count(*) FROM {{work_tokens}}
UNION ALL SELECT 'work_fandom_pairs', count(*) FROM {{work_fandom_pairs}}
UNION ALL SELECT 'fandoms', count(*) FROM {{fandom_stats}}
UNION ALL SELECT 'title_matches', count(*) FROM {{keyed_games}} JOIN {{keyed_fandoms}} ON name_norm = tag_norm
UNION ALL SELECT 'linked_games', count(*) FROM {{linked_games}}
UNION ALL SELECT 'paid_games', count(*) FROM {{linked_games}} WHERE price_usd > 0
