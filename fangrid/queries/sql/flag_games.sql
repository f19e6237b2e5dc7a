SELECT appid, lower(name) AS name_clean, lower(developer) AS developer_clean, lower(publisher) AS publisher_clean,
    rating, coalesce(rating > 0.8::DOUBLE, false)::INT AS is_top_rated
FROM {{clean_games}}
