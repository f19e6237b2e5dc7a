SELECT token, count(*) AS use_count, count(DISTINCT work) AS work_count,
    token IN (SELECT id FROM tag_updates) AS in_later_dump
FROM {{work_tokens}}
WHERE token <> '' AND token NOT IN (SELECT id FROM tags_raw)
GROUP BY token
