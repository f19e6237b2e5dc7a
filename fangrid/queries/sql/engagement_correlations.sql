WITH points AS (
    SELECT measure, fic_count::DOUBLE AS x, y
    FROM (
        SELECT fic_count, CASE WHEN price_usd > 0 THEN estimated_revenue END AS estimated_revenue, owners_mid, rating,
            ccu::DOUBLE AS ccu, average_forever::DOUBLE AS average_forever
        FROM {{joined_analysis}}
        WHERE name_norm <> ''
    ) UNPIVOT (y FOR measure IN (estimated_revenue, owners_mid, rating, ccu, average_forever))
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS y_rank
    FROM points
)
SELECT measure, count(y) AS game_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT unnest(['estimated_revenue', 'owners_mid', 'rating', 'ccu', 'average_forever']) AS measure)
LEFT JOIN ranked USING (measure)
GROUP BY measure
