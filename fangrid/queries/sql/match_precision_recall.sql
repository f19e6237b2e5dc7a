WITH pairs AS (
    SELECT name, fandom_name, sum(if(verdict = 'same', 1, -1)) AS margin
    FROM (SELECT DISTINCT * FROM title_judgments) JOIN {{clean_games}} USING (appid)
    WHERE fandom_name IS NOT NULL AND verdict IN ('same', 'different')
    GROUP BY appid, name, fandom_name
),
titles AS (SELECT unnest([name, fandom_name]) AS title FROM pairs),
keys AS {{keyed_titles}},
decisions AS (
    SELECT margin, [
        name = fandom_name,
        lower(name) = lower(fandom_name),
        g.title_key = f.title_key,
        g.title_key = f.title_key AND g.title_key <> '',
        g.title_key = f.title_key AND g.title_key <> '' OR g.main_key = f.main_key AND g.main_key <> ''
    ] AS accepted
    FROM pairs JOIN keys g ON g.title = name JOIN keys f ON f.title = fandom_name
)
SELECT strategy,
    count(*) FILTER (accepted[nth] AND margin > 0) AS true_positives,
    count(*) FILTER (accepted[nth] AND margin < 0) AS false_positives,
    count(*) FILTER (NOT accepted[nth] AND margin > 0) AS false_negatives,
    count(*) FILTER (NOT accepted[nth] AND margin < 0) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM (VALUES (1, 'exact'), (2, 'lower_case'), (3, 'normalized'), (4, 'normalized_non_empty'), (5, 'full_or_main'))
    strategies(nth, strategy)
LEFT JOIN decisions ON true
GROUP BY strategy
