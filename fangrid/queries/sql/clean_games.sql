WITH texts AS (SELECT unnest([price, initialprice]) AS text FROM games_raw),
numbers AS {{numeric_texts}},
derived AS (
    SELECT g.*,
        p.number / 100 AS price_usd,
        i.number / 100 AS initialprice_usd,
        TRY_CAST(regexp_extract(replace(owners, ',', ''), '^(\d+)[\s\x0B]*\.\.', 1) AS DOUBLE) AS owners_low,
        TRY_CAST(regexp_extract(replace(owners, ',', ''), '\.\.[\s\x0B]*(\d+)$', 1) AS DOUBLE) AS owners_high
    FROM games_raw g
    LEFT JOIN numbers p ON p.text = g.price
    LEFT JOIN numbers i ON i.text = g.initialprice
    WHERE appid::VARCHAR || name || developer || publisher || price || initialprice || discount || owners
        || average_forever || average_2weeks || median_forever || median_2weeks || ccu || positive || negative
        IS NOT NULL
)
SELECT appid, name, developer, publisher, discount, owners, average_forever, average_2weeks, median_forever,
    median_2weeks, ccu, positive, negative, price_usd, initialprice_usd, owners_low, owners_high,
    (owners_low + owners_high) / 2 AS owners_mid,
    positive + negative AS total_reviews,
    CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS rating,
    price_usd * ((owners_low + owners_high) / 2) AS estimated_revenue
FROM derived
