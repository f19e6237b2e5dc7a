WITH lines AS (SELECT * FROM tag_lines WHERE line <> 'id,type,name,canonical,cached_count,merger_id')
SELECT line_id, file_name, status, v[1] AS id, v[2] AS type, v[3] AS name, v[4] AS canonical, v[5] AS cached_count,
    v[6] AS merger_id
FROM {{six_csv_fields}}
