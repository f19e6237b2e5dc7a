SELECT creation_date, language, complete, word_count, tags
FROM works_raw
WHERE creation_date IS NOT NULL AND word_count IS NOT NULL AND tags IS NOT NULL
