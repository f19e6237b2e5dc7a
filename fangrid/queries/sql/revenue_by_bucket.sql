SELECT rating_engagement_combo, min(estimated_revenue) AS min_estimated_revenue,
    max(estimated_revenue) AS max_estimated_revenue, avg(estimated_revenue) AS avg_estimated_revenue,
    quantile_disc(estimated_revenue, 0.5) AS median_estimated_revenue, count(*) AS group_count
FROM {{joined_analysis}}
WHERE price_usd > 0
GROUP BY 1
ORDER BY 1
