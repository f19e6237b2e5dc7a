WITH members AS (
    SELECT key AS field_name,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer' WHEN 'NULL' THEN NULL ELSE lower(type) END AS kind
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS record FROM game_lines), json_each(record)
    WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
        coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds, count(DISTINCT kind) AS kind_count
    FROM members
    GROUP BY field_name
)
SELECT field_name,
    (row_number() OVER (ORDER BY list_position(
        ['appid', 'name', 'developer', 'publisher', 'score_rank', 'owners', 'average_forever', 'average_2weeks',
            'median_forever', 'median_2weeks', 'ccu', 'price', 'initialprice', 'discount', 'tags', 'languages',
            'genre'],
        field_name
    ) NULLS LAST, field_name))::INT AS ordinal,
    present_count, null_count, kinds,
    CASE WHEN kind_count = 1 THEN kinds WHEN kinds = 'float,integer' THEN 'float' ELSE 'string' END AS inferred_kind
FROM fields
