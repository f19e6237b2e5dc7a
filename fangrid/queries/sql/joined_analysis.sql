WITH voted AS (
    SELECT *, coalesce(rating > 0.8::DOUBLE, false)::INT AS is_top_rated,
        (avg_per_tag > quantile_disc(avg_per_tag, 0.5) OVER ())::INT AS avg_above_med,
        (med_per_tag > quantile_disc(med_per_tag, 0.5) OVER ())::INT AS med_above_med,
        (ccu_per_tag > quantile_disc(ccu_per_tag, 0.5) OVER ())::INT AS ccu_above_med
    FROM {{linked_games}}
)
SELECT appid, name, developer, publisher, discount, owners, average_forever, average_2weeks, median_forever,
    median_2weeks, ccu, positive, negative, price_usd, initialprice_usd, owners_low, owners_high, owners_mid,
    total_reviews, rating, estimated_revenue, is_top_rated, name_norm, name_norm AS name_main, fandom_name, fic_count,
    avg_word_count, cached_count, tag_norm, tag_norm AS tag_main, avg_per_tag, med_per_tag, ccu_per_tag,
    avg_above_med, med_above_med, ccu_above_med,
    avg_above_med + med_above_med + ccu_above_med AS female_engagement_score,
    (female_engagement_score >= 2)::INT AS is_high_female_engagement,
    is_top_rated::VARCHAR || is_high_female_engagement AS rating_engagement_combo
FROM voted
