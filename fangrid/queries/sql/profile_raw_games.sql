WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM games_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(seen) AS distinct_count, (SELECT count(*) FROM games_raw) AS record_count
FROM (
    SELECT unnest(['appid', 'name', 'price', 'initialprice', 'discount', 'owners', 'average_forever', 'average_2weeks',
        'ccu', 'positive', 'negative']) AS column_name
)
LEFT JOIN (SELECT DISTINCT column_name, value, true AS seen FROM cells) USING (column_name)
GROUP BY column_name
