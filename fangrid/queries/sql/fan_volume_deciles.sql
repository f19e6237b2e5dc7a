SELECT decile, count(*) AS game_count, min(fic_count) AS min_fic_count, max(fic_count) AS max_fic_count,
    avg(is_top_rated) AS top_rated_share, quantile_disc(estimated_revenue, 0.5) AS median_estimated_revenue,
    sum(estimated_revenue) AS total_revenue
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY fic_count) - 1) // count(*) OVER ())::INT AS decile
    FROM {{joined_analysis}}
    WHERE name_norm <> '' AND price_usd > 0
)
GROUP BY decile
