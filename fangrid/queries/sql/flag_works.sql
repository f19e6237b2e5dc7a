SELECT creation_date, language, language_clean, words AS word_count, coalesce(words > 10000, false)::INT AS is_long_fic
FROM {{typed_works}}
