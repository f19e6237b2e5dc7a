SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, quantile_disc(value, 0.5) AS median_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT unnest(['discount', 'average_forever', 'average_2weeks', 'median_forever', 'median_2weeks', 'ccu',
        'positive', 'negative', 'price_usd', 'initialprice_usd', 'owners_low', 'owners_high', 'owners_mid',
        'total_reviews', 'rating', 'estimated_revenue']) AS column_name
)
LEFT JOIN {{game_numbers}} USING (column_name)
GROUP BY column_name
