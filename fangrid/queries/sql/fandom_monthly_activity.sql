WITH months AS (
    SELECT fandom_id, date_trunc('month', created_on)::DATE AS month_start, count(*) AS work_count,
        sum(words) AS total_words
    FROM {{work_fandoms}}
    WHERE created_on IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, coalesce(p.work_count, 0) AS previous_count,
    (sum(m.work_count) OVER (PARTITION BY m.fandom_id ORDER BY m.month_start))::BIGINT AS running_count
FROM months m LEFT JOIN months p ON p.fandom_id = m.fandom_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
