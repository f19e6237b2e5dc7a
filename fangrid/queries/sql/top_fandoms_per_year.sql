WITH places AS (
    SELECT year(created_on)::INT AS creation_year, fandom_id, name AS fandom_name, count(*) AS work_count,
        (row_number() OVER (PARTITION BY creation_year ORDER BY count(*) DESC, fandom_id))::INT AS place
    FROM {{work_fandoms}}
    WHERE created_on IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT t.creation_year, t.place, t.fandom_id, t.fandom_name, t.work_count, t.work_count / y.works AS year_share,
    p.place AS previous_place
FROM places t
JOIN (SELECT year(created_on) AS creation_year, count(*) AS works FROM {{typed_works}} GROUP BY 1) y
    USING (creation_year)
LEFT JOIN places p ON p.fandom_id = t.fandom_id AND p.creation_year = t.creation_year - 1
WHERE t.place <= 20
