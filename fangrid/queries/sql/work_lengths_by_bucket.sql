SELECT rating_engagement_combo, count(*) AS work_count, count(*) FILTER (words > 10000) AS long_count,
    avg(words) AS avg_word_count, quantile_disc(words, 0.5) AS median_word_count
FROM (
    SELECT DISTINCT rating_engagement_combo, work, words
    FROM {{work_fandoms}} w JOIN {{joined_analysis}} g ON g.fandom_name = w.name
)
GROUP BY rating_engagement_combo
