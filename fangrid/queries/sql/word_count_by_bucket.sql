SELECT rating_engagement_combo, min(avg_word_count) AS min_word_count_per_game,
    max(avg_word_count) AS max_word_count_per_game, avg(avg_word_count) AS avg_word_count_per_game,
    quantile_disc(avg_word_count, 0.5) AS median_word_count_per_game, count(*) AS group_count
FROM {{joined_analysis}}
GROUP BY 1
ORDER BY 1
