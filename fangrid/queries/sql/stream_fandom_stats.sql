SELECT fandom_name, fic_count, avg_word_count FROM {{fandom_stats}}
