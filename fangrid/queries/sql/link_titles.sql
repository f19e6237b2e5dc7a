SELECT appid, name, tag_norm, fandom_name, fic_count, candidate_count FROM {{linked_games}}
