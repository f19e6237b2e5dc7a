SELECT (row_number() OVER (ORDER BY fic_count DESC, fandom_name))::INT AS place, *
FROM {{fandom_stats}}
QUALIFY place <= 20
