SELECT grouping(creation_year, language_clean, is_complete)::INT AS rolled_up,
    creation_year, language_clean, is_complete,
    count(*) AS work_count, count(*) FILTER (words > 10000) AS long_count, sum(words) AS total_words,
    avg(words) AS avg_word_count
FROM (SELECT *, year(created_on)::INT AS creation_year FROM {{typed_works}})
GROUP BY CUBE (creation_year, language_clean, is_complete)
HAVING count(*) > 0
