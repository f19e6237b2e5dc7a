WITH genres AS (
    SELECT DISTINCT appid, trim(entry, ' ') AS genre
    FROM (SELECT appid, unnest(string_split(genre, ',')) AS entry FROM games_raw)
    WHERE trim(entry, ' ') <> ''
)
SELECT genre, rating_engagement_combo, count(*) AS game_count,
    count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share,
    avg(estimated_revenue) FILTER (price_usd > 0) AS avg_estimated_revenue
FROM {{joined_analysis}} LEFT JOIN genres USING (appid)
GROUP BY genre, rating_engagement_combo
