SELECT id, t.name, cached AS cached_count, count(work) AS work_count, cached - count(work) AS drift
FROM {{typed_fandom_tags}} t LEFT JOIN {{work_fandoms}} ON fandom_id = id
GROUP BY id, t.name, cached
HAVING drift IS DISTINCT FROM 0
