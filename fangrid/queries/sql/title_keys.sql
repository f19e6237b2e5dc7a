WITH titles AS (
    SELECT 'game' AS source, appid::VARCHAR AS source_id, name AS title FROM games_raw WHERE name IS NOT NULL
    UNION ALL
    SELECT 'fandom', id, name FROM {{clean_tags}}
)
SELECT source, source_id, title, title_key, main_key FROM titles JOIN {{keyed_titles}} USING (title)
