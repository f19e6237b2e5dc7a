SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST))::INT AS place,
    value, count(*) AS row_count
FROM {{game_numbers}}
GROUP BY column_name, value
QUALIFY place <= 5
