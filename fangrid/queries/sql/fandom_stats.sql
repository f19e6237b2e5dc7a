SELECT name AS fandom_name, count(*) AS fic_count, avg(words) AS avg_word_count, sum(cached) AS cached_count
FROM {{work_tokens}} JOIN {{typed_fandom_tags}} ON id = token
GROUP BY name
