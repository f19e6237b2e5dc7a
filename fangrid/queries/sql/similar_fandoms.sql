WITH casts AS (
    SELECT fandom_id, t.token, count(*) OVER (PARTITION BY fandom_id) AS size
    FROM {{work_fandoms}} f JOIN {{work_tags}} t USING (work)
    WHERE t.type = 'Character'
    GROUP BY fandom_id, t.token
    HAVING count(*) >= 2
    QUALIFY size >= 3
)
SELECT a.fandom_id AS fandom_a, b.fandom_id AS fandom_b, count(*) AS shared_characters,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM casts a JOIN casts b ON a.token = b.token AND a.fandom_id < b.fandom_id
GROUP BY a.fandom_id, b.fandom_id, a.size, b.size
HAVING jaccard >= 0.5
