WITH titles AS (SELECT name AS title FROM games_raw)
SELECT g.*, title_key AS name_norm, main_key AS game_main FROM {{clean_games}} g JOIN {{keyed_titles}} ON title = name
