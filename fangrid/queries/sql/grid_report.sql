-- The report over the relation `placed` of matched games, which the including statement defines.
SELECT rating_engagement_combo, count(*) AS game_count, count(*) FILTER (price_usd > 0) AS paid_count,
    avg(estimated_revenue) FILTER (price_usd > 0) AS avg_estimated_revenue,
    quantile_disc(estimated_revenue, 0.5) FILTER (price_usd > 0) AS median_estimated_revenue,
    avg(avg_word_count) AS avg_word_count_per_game, quantile_disc(avg_word_count, 0.5) AS median_word_count_per_game
FROM placed
GROUP BY 1
ORDER BY 1
