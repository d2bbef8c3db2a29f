WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
team_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM cur_team 
),
team_el AS (
    SELECT id AS team_id, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM team_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
)
SELECT team_id, CAST(pos AS INTEGER) AS pos, CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END AS person_key, lower(CASE WHEN json_type(e, '$.roles[0]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.roles[0]') END) AS role_code, lower(CASE WHEN json_type(e, '$.roles[1]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.roles[1]') END) AS role_code2, CASE WHEN json_type(e, '$.roles') = 'ARRAY' THEN CAST(json_array_length(e, '$.roles') AS INTEGER) END AS n_roles
FROM team_el
