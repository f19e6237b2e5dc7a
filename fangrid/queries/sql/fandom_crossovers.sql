WITH sizes AS {{fandom_sizes}}
SELECT p.*, a.works AS works_a, b.works AS works_b, shared_works / (a.works + b.works - shared_works) AS jaccard
FROM {{shared_works}} p JOIN sizes a ON a.fandom_id = fandom_a JOIN sizes b ON b.fandom_id = fandom_b
WHERE shared_works >= 2 AND fandom_a < fandom_b
