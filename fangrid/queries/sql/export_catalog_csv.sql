SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT appid, name, developer, publisher, score_rank, owners, average_forever, average_2weeks, median_forever,
        median_2weeks, ccu, price, initialprice, discount, to_json(tags) AS tags, languages, genre, negative, positive
    FROM games_raw
)
