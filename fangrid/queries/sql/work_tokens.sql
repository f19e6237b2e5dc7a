SELECT * EXCLUDE (tags), unnest(string_split(tags, '+')) AS token FROM {{typed_works}}
