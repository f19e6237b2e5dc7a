WITH best_links AS (
    FROM {{link_main_titles}}
    QUALIFY row_number() OVER (
        PARTITION BY appid ORDER BY (match_kind = 'full' AND tag_norm <> '') DESC, fic_count DESC, fandom_name
    ) = 1
),
placed AS (
    SELECT price_usd, estimated_revenue, avg_word_count,
        coalesce(rating > 0.8::DOUBLE, false)::INT::VARCHAR || (
            (average_forever / fic_count > quantile_disc(average_forever / fic_count, 0.5) OVER ())::INT
            + (median_forever / fic_count > quantile_disc(median_forever / fic_count, 0.5) OVER ())::INT
            + (ccu / fic_count > quantile_disc(ccu / fic_count, 0.5) OVER ())::INT >= 2
        )::INT AS rating_engagement_combo
    FROM best_links JOIN {{clean_games}} USING (appid) JOIN {{fandom_stats}} USING (fandom_name, fic_count)
)
SELECT * FROM {{grid_report}}
