WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
cur_person AS (SELECT DISTINCT * FROM person_extract WHERE extracted_at = (SELECT max(extracted_at) FROM person_extract)),
act_area AS (SELECT id AS area_id, name AS area_name, area_type, members FROM cur_area WHERE status = 'ACTIVE'),
team_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM cur_team WHERE status = 'ACTIVE'
),
team_el AS (
    SELECT id AS team_id, name AS team_name, area_id, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM team_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
area_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM act_area 
),
area_el AS (
    SELECT area_id, area_name, area_type, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM area_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
entries AS (
    SELECT t.team_id, t.team_name, a.area_id, a.area_name, a.area_type, CASE WHEN json_type(t.e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(t.e, '$.ident') END AS person_key,
           lower(CASE WHEN json_type(t.e, '$.roles[0]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(t.e, '$.roles[0]') END) AS role_code, lower(CASE WHEN json_type(t.e, '$.roles[1]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(t.e, '$.roles[1]') END) AS role_code2, 'Team' AS level
    FROM team_el t JOIN act_area a ON t.area_id = a.area_id
    UNION ALL
    SELECT NULL, NULL, area_id, area_name, area_type, CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END, lower(CASE WHEN json_type(e, '$.roles[0]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.roles[0]') END), lower(CASE WHEN json_type(e, '$.roles[1]') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.roles[1]') END), 'Area' FROM area_el
),
m_ids AS (
    SELECT p.name AS person_name, e.person_key, e.team_id, e.team_name, r1.role, r2.role AS role2,
           r1.role_type, r2.role_type AS role_type2, p.resource_type, e.area_id, e.area_name, e.area_type,
           p.start_date, e.level
    FROM entries e
    JOIN cur_person p ON p.person_key = e.person_key
    LEFT JOIN role_codes r1 ON r1.code = e.role_code
    LEFT JOIN role_codes r2 ON r2.code = e.role_code2
    WHERE e.area_name IS NOT NULL
),
m AS (
    SELECT person_name, person_key, team_name, role, role2, role_type, role_type2, resource_type,
           area_name, area_type, start_date, level
    FROM m_ids
),
d AS (SELECT area_name, person_key, date_diff('day', start_date, DATE '2025-01-01') AS days FROM m)
SELECT d.area_name, h.age_band, round(sum(d.days) / (count(d.days) * 365), 0) AS avg_tenure_years, round(sum(d.days) / 365, 0) AS sum_tenure_years,
       count(DISTINCT d.person_key) AS headcount
FROM d LEFT JOIN (SELECT * FROM hr_records WHERE person_key IS NOT NULL) h ON h.person_key = d.person_key
GROUP BY ALL
