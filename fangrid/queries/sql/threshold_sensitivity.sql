SELECT rating_percent, min_votes,
    coalesce(rating > rating_percent / 100, false)::INT::VARCHAR || (female_engagement_score >= min_votes)::INT
        AS rating_engagement_combo,
    count(*) AS game_count, count(*) FILTER (price_usd > 0) AS paid_count,
    quantile_disc(estimated_revenue, 0.5) FILTER (price_usd > 0) AS median_estimated_revenue
FROM (
    SELECT *, unnest([1, 2, 3]) AS min_votes
    FROM (SELECT *, unnest([70, 75, 80, 85, 90]) AS rating_percent FROM {{joined_analysis}})
)
GROUP BY 1, 2, 3
