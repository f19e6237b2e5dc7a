WITH scraped AS (
    SELECT g.*,
        CASE WHEN status = 'ok' THEN if(json_type(line, 'genre') = 'VARCHAR', line ->> 'genre', NULL) END AS genre
    FROM {{load_game_lines}} g JOIN game_lines USING (line_id)
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY line_id) = 1
),
all_works AS (FROM works_raw UNION ALL BY NAME FROM {{load_work_lines}}),
latest_tags AS (
    FROM (FROM tags_raw UNION ALL BY NAME FROM {{load_tag_lines}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT appid, name, genre, price_usd, rating, estimated_revenue, fandom_name, fic_count, avg_word_count,
    female_engagement_score, rating_engagement_combo
FROM (
    WITH games_raw AS (FROM scraped), works_raw AS (FROM all_works), tags_raw AS (FROM latest_tags)
    FROM {{joined_analysis}}
)
JOIN (SELECT appid, genre FROM scraped) USING (appid)
