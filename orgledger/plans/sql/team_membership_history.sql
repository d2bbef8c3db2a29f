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
runs AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no FROM (SELECT DISTINCT extracted_at FROM team_extract)),
p AS (SELECT DISTINCT p.team_id, p.person_key, p.extracted_at, r.run_no FROM pairs p JOIN runs r USING (extracted_at)),
g AS (SELECT *, run_no - row_number() OVER (PARTITION BY team_id, person_key ORDER BY run_no) AS island FROM p)
SELECT team_id, person_key, min(extracted_at) AS from_run, max(extracted_at) AS to_run, count(*) AS runs
FROM g GROUP BY team_id, person_key, island
