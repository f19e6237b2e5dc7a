SELECT rating_engagement_combo, count(*) AS game_count FROM {{joined_analysis}} GROUP BY 1 ORDER BY 1
