SELECT (row_number() OVER (ORDER BY count(*) DESC, words NULLS FIRST))::INT AS place, words AS word_count,
    count(*) AS work_count
FROM {{typed_works}}
GROUP BY words
QUALIFY place <= 5
