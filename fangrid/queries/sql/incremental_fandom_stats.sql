WITH new_pairs AS (WITH works_raw AS {{load_work_lines}} FROM {{work_fandom_pairs}})
SELECT fandom_name, count(*) AS fic_count, count(*) FILTER (is_new) AS added_count, avg(word_count) AS avg_word_count
FROM (SELECT *, false AS is_new FROM {{work_fandom_pairs}} UNION ALL SELECT *, true FROM new_pairs)
GROUP BY fandom_name
