SELECT creation_date, language, complete, words AS word_count, token AS tag_id, name AS fandom_name
FROM {{work_tokens}} JOIN {{clean_tags}} ON id = token
