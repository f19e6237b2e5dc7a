SELECT owners_low, owners_high, count(*) AS game_count, count(fandom_name) AS matched_count,
    count(fandom_name) / count(*) AS match_rate,
    avg(estimated_revenue) FILTER (price_usd > 0 AND fandom_name IS NOT NULL) AS avg_revenue_matched,
    avg(estimated_revenue) FILTER (price_usd > 0 AND fandom_name IS NULL) AS avg_revenue_unmatched
FROM {{clean_games}} LEFT JOIN (FROM {{link_titles}} WHERE tag_norm <> '') USING (appid)
GROUP BY owners_low, owners_high
