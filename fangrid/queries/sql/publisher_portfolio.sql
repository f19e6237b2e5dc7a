SELECT publisher_clean, count(*) AS game_count, sum(estimated_revenue) AS total_revenue,
    CASE WHEN sum(total_reviews) > 0 THEN sum(positive) / sum(total_reviews) END AS pooled_rating,
    first(appid ORDER BY estimated_revenue DESC NULLS LAST, appid) AS top_appid, count(fandom_name) AS matched_count,
    coalesce(sum(fic_count) FILTER (nth = 1), 0)::BIGINT AS fic_count
FROM (
    SELECT *, lower(publisher) AS publisher_clean, row_number() OVER (PARTITION BY lower(publisher), fandom_name) AS nth
    FROM {{clean_games}} LEFT JOIN (FROM {{link_titles}} WHERE tag_norm <> '') USING (appid)
)
GROUP BY publisher_clean
