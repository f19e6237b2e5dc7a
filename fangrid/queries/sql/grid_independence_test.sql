WITH cells AS (
    SELECT count(*) FILTER (rating_engagement_combo = '00') AS n00,
        count(*) FILTER (rating_engagement_combo = '01') AS n01,
        count(*) FILTER (rating_engagement_combo = '10') AS n10,
        count(*) FILTER (rating_engagement_combo = '11') AS n11
    FROM {{joined_analysis}}
)
SELECT n00, n01, n10, n11, d / sqrt(m) AS phi, (n00 + n01 + n10 + n11) * d * d / m AS chi_square,
    chi_square > 3.841 AS is_significant, n00::DOUBLE * n11 / nullif(n01::DOUBLE * n10, 0) AS odds_ratio
FROM (
    SELECT *, n00::DOUBLE * n11 - n01::DOUBLE * n10 AS d,
        nullif((n00 + n01)::DOUBLE * (n10 + n11) * (n00 + n10) * (n01 + n11), 0) AS m
    FROM cells
)
