SELECT count(*) AS work_count, count(words) AS value_count, avg(words) AS mean_word_count,
    quantile_disc(words, 0.5) AS median_word_count, stddev_samp(words) AS stddev_word_count,
    min(words) AS min_word_count, max(words) AS max_word_count, count(*) FILTER (words > 10000) AS long_count,
    long_count / nullif(work_count, 0) AS long_share
FROM {{typed_works}}
