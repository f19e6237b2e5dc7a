SELECT appid, fetched_at, lag(rating) OVER (PARTITION BY appid ORDER BY fetched_at) AS previous_rating, rating,
    (rating > 0.8::DOUBLE)::INT AS is_top_rated
FROM (
    SELECT DISTINCT appid, fetched_at, positive / (positive + negative) AS rating
    FROM game_snapshots
    WHERE positive + negative > 0
)
QUALIFY (rating > 0.8::DOUBLE) <> (previous_rating > 0.8::DOUBLE)
