WITH t AS (SELECT DISTINCT * FROM team_extract WHERE status = 'ACTIVE'),
ar AS (SELECT DISTINCT * FROM area_extract WHERE status = 'ACTIVE' AND extracted_at IN (SELECT extracted_at FROM team_extract)),
pe AS (SELECT DISTINCT * FROM person_extract),
team_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM t 
),
team_el AS (
    SELECT extracted_at, area_id, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM team_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
area_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM ar 
),
area_el AS (
    SELECT extracted_at, id AS area_id, name AS area_name, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM area_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
rows AS (
    SELECT te.extracted_at, a.id AS area_id, a.name AS area_name, CASE WHEN json_type(te.e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(te.e, '$.ident') END AS person_key
    FROM team_el te JOIN ar a ON a.id = te.area_id AND a.extracted_at = te.extracted_at
    UNION ALL
    SELECT extracted_at, area_id, area_name, CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END FROM area_el
)
SELECT r.extracted_at, r.area_id, max(r.area_name) AS area_name, count(DISTINCT r.person_key) AS headcount
FROM rows r JOIN pe p ON p.person_key = r.person_key AND p.extracted_at = r.extracted_at
WHERE r.area_name IS NOT NULL
GROUP BY r.extracted_at, r.area_id
