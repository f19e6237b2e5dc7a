WITH RECURSIVE total AS (SELECT count(*) AS n FROM {{clean_works}}),
held AS MATERIALIZED (
    SELECT work, token FROM {{work_tags}}
    WHERE type IN ('Fandom', 'Character', 'Relationship', 'Freeform')
    QUALIFY count(*) OVER (PARTITION BY token) >= (SELECT greatest(10, n / 200) FROM total)
),
subsets AS (
    SELECT work, [token] AS items FROM held
    UNION ALL
    SELECT s.work, list_append(items, token) FROM subsets s JOIN held h ON h.work = s.work AND token > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, token) >= (SELECT greatest(10, n / 200) FROM total)
),
frequent AS (SELECT items, count(*) AS works FROM subsets GROUP BY items),
rules AS (
    SELECT [item FOR item IN items IF item <> consequent] AS given, consequent, works
    FROM (SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
)
SELECT array_to_string(given, '+') AS antecedent, consequent, r.works AS work_count, r.works / g.works AS confidence,
    r.works / g.works / (c.works / (SELECT n FROM total)) AS lift
FROM rules r JOIN frequent g ON g.items = given JOIN frequent c ON c.items = [consequent]
WHERE 4 * r.works >= g.works
