SELECT fandom_id, t.type AS tag_type,
    (row_number() OVER (PARTITION BY fandom_id, t.type ORDER BY count(*) DESC, t.token))::INT AS place,
    t.token AS tag_id, t.name AS tag_name, count(*) AS work_count, count(*) / works AS work_share
FROM {{work_fandoms}} f JOIN {{work_tags}} t USING (work) JOIN {{fandom_sizes}} USING (fandom_id)
WHERE t.type IN ('Character', 'Relationship', 'Freeform')
GROUP BY fandom_id, works, t.type, t.token, t.name
QUALIFY place <= 5
