-- One row per cleaned game and numeric column.
SELECT column_name, value
FROM (SELECT COLUMNS(* EXCLUDE (appid, name, developer, publisher, owners))::DOUBLE FROM {{clean_games}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
