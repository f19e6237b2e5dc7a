-- Every two fandom tags that some work holds together, in both orders.
WITH held AS {{work_fandoms}}
SELECT a.fandom_id AS fandom_a, b.fandom_id AS fandom_b, count(*) AS shared_works
FROM held a JOIN held b ON a.work = b.work AND a.fandom_id <> b.fandom_id
GROUP BY 1, 2
