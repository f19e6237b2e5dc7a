SELECT table_name, column_name, flag::VARCHAR AS value, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM (
    SELECT 'games_cleaned' AS table_name, 'is_top_rated' AS column_name, is_top_rated AS flag FROM {{flag_games}}
    UNION ALL
    SELECT 'works_cleaned', 'is_long_fic', is_long_fic FROM {{flag_works}}
)
GROUP BY table_name, column_name, flag
