SELECT *, token AS fandom_id FROM {{work_tags}} WHERE type = 'Fandom' AND name IS NOT NULL
