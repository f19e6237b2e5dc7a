WITH titles AS (SELECT name AS title FROM tags_raw WHERE type = 'Fandom')
SELECT f.*, title_key AS tag_norm, main_key AS fandom_main
FROM {{fandom_stats}} f JOIN {{keyed_titles}} ON title = fandom_name
