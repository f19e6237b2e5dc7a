WITH cells AS (
    SELECT 'works_raw' AS table_name, column_name, value
    FROM works_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (language, complete, restricted))
    UNION ALL
    SELECT 'tags_raw', column_name, value
    FROM tags_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (type, canonical))
)
SELECT table_name, column_name, value, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS table_rows
FROM cells
GROUP BY table_name, column_name, value
