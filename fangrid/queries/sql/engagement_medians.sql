WITH metrics AS (SELECT unnest(['avg_per_tag', 'med_per_tag', 'ccu_per_tag']) AS metric),
ratios AS (
    SELECT metric, value, quantile_disc(value, 0.5) OVER (PARTITION BY metric) AS cutoff
    FROM {{linked_games}} UNPIVOT (value FOR metric IN (avg_per_tag, med_per_tag, ccu_per_tag))
)
SELECT metric, count(value) AS game_count, min(cutoff) AS median_value,
    count(*) FILTER (value > cutoff) AS above_count, count(*) FILTER (value = cutoff) AS tied_count
FROM metrics LEFT JOIN ratios USING (metric)
GROUP BY metric
