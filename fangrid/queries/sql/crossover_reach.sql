WITH RECURSIVE edges AS MATERIALIZED (FROM {{shared_works}} WHERE shared_works >= 2),
reached(fandom_id, hops, nearest_fandom_id) USING KEY (fandom_id) AS (
    SELECT id, 0, id FROM {{clean_tags}} WHERE name IN (SELECT fandom_name FROM {{link_titles}} WHERE tag_norm <> '')
    UNION ALL
    SELECT fandom_b, min(hops) + 1, min(nearest_fandom_id)
    FROM reached JOIN edges ON fandom_a = fandom_id
    WHERE fandom_b NOT IN (SELECT fandom_id FROM recurring.reached)
    GROUP BY fandom_b
)
SELECT * FROM reached
