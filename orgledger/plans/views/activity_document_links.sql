-- Teams of the latest extract run with the names of their areas.
WITH teams AS (
    SELECT DISTINCT id, name, area_id FROM {team_extract}
    WHERE extracted_at = (SELECT max(extracted_at) FROM {team_extract})
),
areas AS (
    SELECT DISTINCT id, name FROM {area_extract}
    WHERE extracted_at = (SELECT max(extracted_at) FROM {area_extract})
),
directory AS (
    SELECT t.id AS team_id, t.name AS team_name, a.name AS area_name FROM teams t LEFT JOIN areas a ON t.area_id = a.id
),
-- The known teams in each distinct list of owners.
owners AS (
    SELECT l.team_ids, d.* FROM (
        SELECT team_ids, explode(array_distinct(team_ids)) AS member FROM (SELECT DISTINCT team_ids FROM {processing_activities} WHERE active)
    ) l JOIN directory d ON d.team_id = l.member
)
SELECT 'B' || a.number AS activity_no, 'E' || d.number AS doc_no, o.team_name, o.area_name, d.department AS doc_department,
       a.name AS activity_name, a.department, a.status, a.active, a.purpose,
       CASE WHEN a.dpia_needed THEN 'Yes' WHEN NOT a.dpia_needed THEN 'No' ELSE 'Not assessed' END AS dpia_need,
       CASE WHEN a.dpia_needed THEN coalesce(a.dpia_ref, '(DPIA needed, reference missing)')
            WHEN NOT a.dpia_needed THEN '(DPIA not relevant)' ELSE '(DPIA need unknown)' END AS dpia_reference,
       l.n_relevant, l.n_documented, l.n_in_progress, l.n_not_started, d.title AS doc_title, o.team_id,
       'https://example.org/purposes/' || a.purpose_code || '/' || a.activity_id AS catalog_url,
       'https://example.org/documents?activity=' || a.activity_id AS compliance_url,
       a.activity_id, l.doc_id
FROM {processing_activities} a
LEFT JOIN owners o ON o.team_ids = a.team_ids
LEFT JOIN {doc_activity_links} l ON l.activity_id = a.activity_id
LEFT JOIN (SELECT * FROM {compliance_docs} WHERE active) d ON d.doc_id = l.doc_id
WHERE a.active
