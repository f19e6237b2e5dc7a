WITH texts AS (SELECT cached_count AS text FROM tags_raw)
SELECT id, name, number AS cached FROM {{clean_tags}} LEFT JOIN {{numeric_texts}} ON text = cached_count
