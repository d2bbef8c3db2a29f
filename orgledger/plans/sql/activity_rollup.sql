WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
acts AS (
    SELECT * FROM processing_activities a
    WHERE a.active AND json_valid(a.systems) AND json_type(a.systems) = 'ARRAY' AND json_array_length(a.systems) > 0
),
team_l AS (
    SELECT x.activity_id, CASE WHEN count(t.team_name) > 0 THEN array_to_string(list_sort(list_distinct(list(t.team_name) FILTER (WHERE t.team_name IS NOT NULL))), ', ') END AS teams, CASE WHEN count(t.area_name) > 0 THEN array_to_string(list_sort(list_distinct(list(t.area_name) FILTER (WHERE t.area_name IS NOT NULL))), ', ') END AS team_areas
    FROM (SELECT DISTINCT activity_id, unnest(team_ids) AS elem FROM acts) x JOIN directory t ON t.team_id = x.elem
    GROUP BY 1
),
links AS (SELECT DISTINCT activity_id, doc_id FROM doc_activity_links),
docs AS (SELECT * FROM compliance_docs WHERE active),
doc_l AS (
    SELECT l.activity_id, CASE WHEN count('E' || d.number) > 0 THEN array_to_string(list_sort(list_distinct(list('E' || d.number) FILTER (WHERE 'E' || d.number IS NOT NULL))), ', ') END AS doc_nos
    FROM links l JOIN docs d ON d.doc_id = l.doc_id GROUP BY 1
),
doc_team_l AS (
    SELECT l.activity_id, CASE WHEN count(t.team_name) > 0 THEN array_to_string(list_sort(list_distinct(list(t.team_name) FILTER (WHERE t.team_name IS NOT NULL))), ', ') END AS doc_teams, CASE WHEN count(t.area_name) > 0 THEN array_to_string(list_sort(list_distinct(list(t.area_name) FILTER (WHERE t.area_name IS NOT NULL))), ', ') END AS doc_areas
    FROM links l JOIN (SELECT DISTINCT doc_id, unnest(team_ids) AS elem FROM docs) e ON e.doc_id = l.doc_id
    JOIN directory t ON t.team_id = e.elem
    GROUP BY 1
),
sys AS (
    SELECT a.activity_id, list_filter(list_transform(from_json(a.systems, '["json"]'), lambda x: CASE WHEN json_type(x, '$.shortName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(x, '$.shortName') END), lambda y: y IS NOT NULL) AS names, greatest(coalesce(len(a.team_ids), 0), 1) AS reps FROM acts a
)
SELECT 'B' || a.number AS activity_no, a.department, a.sections[1].name AS section,
       tl.teams, tl.team_areas, dl.doc_nos, dtl.doc_teams, dtl.doc_areas, a.name AS activity_name, a.purpose, a.status,
       CASE WHEN len(s.names) > 0 THEN array_to_string(flatten(list_transform(range(s.reps), lambda i: s.names)), ', ') END AS systems,
       CASE WHEN a.dpia_needed THEN 'Yes' WHEN NOT a.dpia_needed THEN 'No' ELSE 'Not assessed' END AS dpia_need, CASE WHEN a.dpia_needed THEN coalesce(a.dpia_ref, '(DPIA needed, reference missing)') WHEN NOT a.dpia_needed THEN '(DPIA not relevant)' ELSE '(DPIA need unknown)' END AS dpia_reference, a.number,
       'https://example.org/purposes/' || a.purpose_code || '/' || a.activity_id AS catalog_url,
       'https://example.org/documents?activity=' || a.activity_id AS compliance_url
FROM acts a
JOIN sys s ON s.activity_id = a.activity_id
LEFT JOIN team_l tl ON tl.activity_id = a.activity_id
LEFT JOIN doc_l dl ON dl.activity_id = a.activity_id
LEFT JOIN doc_team_l dtl ON dtl.activity_id = a.activity_id
