WITH recent AS (
    SELECT fandom_id, 12 - date_diff('month', created_on, (SELECT max(created_on) FROM {{typed_works}})) AS posted
    FROM {{work_fandoms}}
),
counts AS (
    SELECT fandom_id, month, count(*) FILTER (posted = month) AS works
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM recent WHERE posted >= 1)
    GROUP BY fandom_id, month
),
fits AS (
    SELECT fandom_id, sum(works)::BIGINT AS recent_works, regr_slope(works, month) AS tilt,
        regr_intercept(works, month) + 13 * regr_slope(works, month) AS next
    FROM counts
    GROUP BY fandom_id
)
SELECT fandom_id, recent_works, CASE WHEN abs(tilt) > 1e-9 THEN tilt ELSE 0 END AS slope,
    CASE WHEN next > 1e-9 THEN next ELSE 0 END AS forecast
FROM fits
