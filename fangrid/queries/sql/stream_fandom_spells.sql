WITH days AS (
    SELECT fandom_id, created_on, count(*) AS works,
        coalesce(created_on - lag(created_on) OVER (PARTITION BY fandom_id ORDER BY created_on) > 30, true) AS starts
    FROM {{work_fandoms}}
    WHERE created_on IS NOT NULL
    GROUP BY fandom_id, created_on
)
SELECT fandom_id, min(created_on) AS first_date, max(created_on) AS last_date, sum(works)::BIGINT AS work_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY fandom_id ORDER BY created_on) AS spell FROM days)
GROUP BY fandom_id, spell
