WITH RECURSIVE members AS MATERIALIZED (SELECT *, source || ':' || source_id AS member FROM {{title_keys}}),
links AS (
    SELECT member AS a, 'title key ' || title_key AS b FROM members WHERE title_key NOT IN ('', 'withheld')
    UNION ALL SELECT member, 'main key ' || main_key FROM members WHERE main_key NOT IN ('', 'withheld')
    UNION ALL SELECT 'fandom:' || t.id, 'fandom:' || m.id
        FROM {{clean_tags}} t JOIN {{clean_tags}} m ON m.id = t.merger_id
),
arcs AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
lowest(node, franchise_id) USING KEY (node) AS (
    SELECT member, member FROM members
    UNION ALL
    SELECT b, min(changed.franchise_id)
    FROM lowest changed JOIN arcs ON a = changed.node LEFT JOIN recurring.lowest known ON known.node = b
    WHERE known.node IS NULL OR changed.franchise_id < known.franchise_id
    GROUP BY b
)
SELECT source, source_id, franchise_id,
    count(*) FILTER (source = 'game') OVER (PARTITION BY franchise_id) AS game_count,
    count(*) FILTER (source = 'fandom') OVER (PARTITION BY franchise_id) AS fandom_count
FROM members JOIN lowest ON node = member
