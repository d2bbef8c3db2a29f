WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
owned AS (
    SELECT DISTINCT t.team_id, e.doc_id
    FROM (SELECT doc_id, unnest(team_ids) AS elem FROM compliance_docs WHERE active) e JOIN directory t ON t.team_id = e.elem
),
crit AS (
    SELECT doc_id, requirement_no, criterion_id, bool_or(coalesce(met AND documented, false)) AS md
    FROM criterion_answers WHERE active GROUP BY ALL
),
per_team AS (
    SELECT o.team_id, count(DISTINCT o.doc_id) AS documents,
           count(DISTINCT CASE WHEN c.doc_id IS NOT NULL THEN (c.doc_id, c.requirement_no, c.criterion_id) END) AS criteria,
           count(DISTINCT CASE WHEN c.md THEN (c.doc_id, c.requirement_no, c.criterion_id) END) AS met_documented
    FROM owned o LEFT JOIN crit c ON c.doc_id = o.doc_id GROUP BY 1
)
SELECT d.team_id, d.team_name, d.area_name, coalesce(p.documents, 0) AS documents, coalesce(p.criteria, 0) AS criteria,
       coalesce(p.met_documented, 0) AS met_documented
FROM directory d LEFT JOIN per_team p ON p.team_id = d.team_id
