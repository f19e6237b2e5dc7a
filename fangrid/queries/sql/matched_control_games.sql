WITH games AS (
    SELECT g.*, nullif(trim(split_part(genre, ',', 1), ' '), '') AS main_genre,
        appid IN (SELECT appid FROM {{link_main_titles}}) AS is_subject
    FROM {{keyed_games}} g JOIN (SELECT appid, genre FROM games_raw) USING (appid)
    WHERE price_usd > 0 AND name_norm <> ''
        AND initialprice_usd IS NOT NULL AND rating IS NOT NULL AND estimated_revenue IS NOT NULL
)
SELECT s.appid, s.main_genre, count(c.appid) OVER (PARTITION BY s.appid) AS candidate_count, c.appid AS control_appid,
    abs(s.average_forever - c.average_forever) AS playtime_gap, s.estimated_revenue,
    c.estimated_revenue AS control_revenue, s.rating, c.rating AS control_rating
FROM (FROM games WHERE is_subject) s
LEFT JOIN (FROM games WHERE NOT is_subject) c
    ON c.initialprice_usd = s.initialprice_usd AND c.main_genre IS NOT DISTINCT FROM s.main_genre
QUALIFY row_number() OVER (PARTITION BY s.appid ORDER BY playtime_gap, c.appid) = 1
