WITH cells AS (
    SELECT 'works_cleaned' AS table_name, column_name, value, creation_date || word_count || tags IS NOT NULL AS is_kept
    FROM works_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (language, complete))
    UNION ALL
    SELECT 'tags_cleaned', 'canonical', canonical, type = 'Fandom' AND name IS NOT NULL FROM tags_raw
),
counts AS (
    SELECT table_name, column_name, value, count(*) FILTER (is_kept) AS row_count, count(*) AS raw_count
    FROM cells
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER (PARTITION BY table_name, column_name))::BIGINT AS table_rows
FROM counts
WHERE row_count > 0
