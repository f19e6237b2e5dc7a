SELECT created_on AS creation_date, language_clean, count(*) AS work_count, sum(words) AS total_words,
    count(*) FILTER (words > 10000) AS long_count
FROM {{typed_works}}
WHERE created_on IS NOT NULL
GROUP BY created_on, language_clean
