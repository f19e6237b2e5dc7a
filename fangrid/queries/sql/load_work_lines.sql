WITH lines AS (SELECT * FROM work_lines WHERE line <> 'creation date,language,restricted,complete,word_count,tags')
SELECT line_id, file_name, status, v[1] AS creation_date, v[2] AS language, v[3] AS restricted, v[4] AS complete,
    v[5] AS word_count, v[6] AS tags
FROM {{six_csv_fields}}
