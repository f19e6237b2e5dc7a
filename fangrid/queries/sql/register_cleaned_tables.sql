WITH declared(table_name, names) AS (
    VALUES ('works_cleaned', ['creation_date', 'language', 'complete', 'word_count', 'tags']),
        ('tags_cleaned', ['id', 'name', 'canonical', 'cached_count', 'merger_id'])
),
contents AS (
    SELECT 'works_cleaned' AS table_name, [creation_date, language, complete, word_count, tags] AS cells
    FROM {{clean_works}}
    UNION ALL
    SELECT 'tags_cleaned', [id, name, canonical, cached_count, merger_id] FROM {{clean_tags}}
)
SELECT table_name, column_name, ordinal::INT AS ordinal, 'string' AS data_type, count(cells) AS row_count,
    count(nullif(cells[ordinal], '')) AS filled_count, coalesce(sum(length(cells[ordinal])), 0)::BIGINT AS total_chars
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal FROM declared)
LEFT JOIN contents USING (table_name)
GROUP BY table_name, column_name, ordinal
