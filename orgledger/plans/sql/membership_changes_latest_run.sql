WITH team_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM team_extract 
),
team_el AS (
    SELECT extracted_at, id, name, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM team_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
pairs AS (SELECT DISTINCT extracted_at, id AS team_id, CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END AS person_key, name AS team_name FROM team_el WHERE CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END IS NOT NULL),
lt AS (SELECT max(extracted_at) AS t FROM team_extract),
pt AS (SELECT max(extracted_at) AS t FROM team_extract WHERE extracted_at < (SELECT t FROM lt)),
a AS (SELECT team_id, person_key, max(team_name) AS team_name FROM pairs WHERE extracted_at = (SELECT t FROM pt) GROUP BY 1, 2),
b AS (SELECT team_id, person_key, max(team_name) AS team_name FROM pairs WHERE extracted_at = (SELECT t FROM lt) GROUP BY 1, 2)
SELECT coalesce(b.team_id, a.team_id) AS team_id, coalesce(b.person_key, a.person_key) AS person_key,
       coalesce(b.team_name, a.team_name) AS team_name, CASE WHEN a.team_id IS NULL THEN 'joined' ELSE 'left' END AS change
FROM a FULL JOIN b ON a.team_id = b.team_id AND a.person_key = b.person_key
WHERE a.team_id IS NULL OR b.team_id IS NULL
