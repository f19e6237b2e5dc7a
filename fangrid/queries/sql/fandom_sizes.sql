SELECT fandom_id, count(*) AS works FROM {{work_fandoms}} GROUP BY fandom_id
