WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
doc_rows AS (SELECT *, row_number() OVER () AS rid FROM compliance_docs WHERE active),
doc_hits AS (
    SELECT d.rid, t.team_id, t.team_name, t.area_name
    FROM (SELECT DISTINCT rid, unnest(team_ids) AS elem FROM doc_rows) d
    JOIN directory t ON t.team_id = d.elem
),
doc_teams AS (
    SELECT d.*, h.team_id, h.team_name, h.area_name
    FROM doc_rows d LEFT JOIN doc_hits h ON h.rid = d.rid
)
SELECT 'E' || d.number AS doc_no, 'K' || a.requirement_no || ' - ' || a.criterion_id AS criterion,
       a.criterion_status, a.requirement_no, a.met, a.documented,
       CASE WHEN a.met AND a.documented THEN 'Met and documented'
            WHEN NOT a.met AND a.documented THEN 'Not met, documented'
            WHEN NOT a.met AND NOT a.documented THEN 'Not met, not documented' END AS requirement_status,
       a.topic, d.title AS doc_title, coalesce(d.team_name, 'No team') AS team_name, d.area_name, d.department,
       a.justification, 'https://example.org/documents/' || d.doc_id AS doc_url, d.doc_id
FROM doc_teams d JOIN criterion_answers a ON a.doc_id = d.doc_id
WHERE a.active AND a.topic IS NOT NULL
