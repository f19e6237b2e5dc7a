SELECT fandom_id, count(*) AS work_count, min(created_on) AS first_date, max(created_on) AS last_date,
    count(DISTINCT language_clean) AS language_count, count(*) FILTER (is_complete) / count(*) AS complete_share,
    count(*) FILTER (words > 10000) / count(*) AS long_share,
    list(words ORDER BY words NULLS LAST)[(count(words) + 1) // 2] AS median_words,
    list(words ORDER BY words NULLS LAST)[(9 * count(words) + 9) // 10] AS p90_words
FROM {{work_fandoms}}
GROUP BY fandom_id
