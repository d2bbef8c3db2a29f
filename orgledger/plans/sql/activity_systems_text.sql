WITH a AS (SELECT * FROM processing_activities WHERE active),
s AS (
    SELECT a.activity_id,
           CASE WHEN json_valid(a.systems) AND json_type(a.systems) = 'ARRAY' THEN from_json(a.systems, '["json"]') END AS arr
    FROM a
)
SELECT activity_id, CAST(len(arr) AS INTEGER) AS n_systems,
       CASE WHEN len(list_filter(list_transform(arr, lambda x: CASE WHEN json_type(x, '$.shortName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(x, '$.shortName') END), lambda y: y IS NOT NULL)) > 0
            THEN array_to_string(list_filter(list_transform(arr, lambda x: CASE WHEN json_type(x, '$.shortName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(x, '$.shortName') END), lambda y: y IS NOT NULL), ', ') END AS systems_text
FROM s
