WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
act_rows AS (SELECT *, row_number() OVER () AS rid FROM processing_activities WHERE active),
act_hits AS (
    SELECT d.rid, t.team_id, t.team_name, t.area_name
    FROM (SELECT DISTINCT rid, unnest(team_ids) AS elem FROM act_rows) d
    JOIN directory t ON t.team_id = d.elem
),
act_teams AS (
    SELECT d.*, h.team_id, h.team_name, h.area_name
    FROM act_rows d LEFT JOIN act_hits h ON h.rid = d.rid
)
SELECT 'B' || a.number AS activity_no, d.doc_no, a.team_name, a.area_name, d.doc_department, a.name AS activity_name,
       a.department, a.status, a.active, a.purpose, CASE WHEN a.dpia_needed THEN 'Yes' WHEN NOT a.dpia_needed THEN 'No' ELSE 'Not assessed' END AS dpia_need, CASE WHEN a.dpia_needed THEN coalesce(a.dpia_ref, '(DPIA needed, reference missing)') WHEN NOT a.dpia_needed THEN '(DPIA not relevant)' ELSE '(DPIA need unknown)' END AS dpia_reference,
       l.n_relevant, l.n_documented, l.n_in_progress, l.n_not_started, d.doc_title, a.team_id,
       'https://example.org/purposes/' || a.purpose_code || '/' || a.activity_id AS catalog_url,
       'https://example.org/documents?activity=' || a.activity_id AS compliance_url, a.activity_id, l.doc_id
FROM act_teams a
LEFT JOIN doc_activity_links l ON l.activity_id = a.activity_id
LEFT JOIN (SELECT doc_id, 'E' || number AS doc_no, title AS doc_title, department AS doc_department FROM compliance_docs WHERE active) d
       ON d.doc_id = l.doc_id
