-- Walks back from the last tag of every chain; tags that are never reached loop.
WITH RECURSIVE reached AS (
    SELECT id, CASE WHEN merger_id IS NULL THEN 'resolved' ELSE 'dangling' END AS status, id AS root_id, 0 AS hops
    FROM tags_raw
    WHERE merger_id IS NULL OR merger_id NOT IN (SELECT id FROM tags_raw)
    UNION ALL
    SELECT t.id, status, root_id, hops + 1 FROM tags_raw t JOIN reached r ON t.merger_id = r.id
)
SELECT id, coalesce(status, 'cycle') AS status, root_id, hops FROM tags_raw LEFT JOIN reached USING (id)
