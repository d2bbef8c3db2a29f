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
        SELECT team_ids, explode(array_distinct(team_ids)) AS member FROM (SELECT DISTINCT team_ids FROM {compliance_docs} WHERE active)
    ) l JOIN directory d ON d.team_id = l.member
)
SELECT 'E' || d.number AS doc_no, 'K' || a.requirement_no || ' - ' || a.criterion_id AS criterion, a.criterion_status,
       a.requirement_no, a.met, a.documented,
       CASE WHEN a.met AND a.documented THEN 'Met and documented'
            WHEN NOT a.met AND a.documented THEN 'Not met, documented'
            WHEN NOT a.met AND NOT a.documented THEN 'Not met, not documented' END AS requirement_status,
       a.topic, d.title AS doc_title, coalesce(o.team_name, 'No team') AS team_name, o.area_name, d.department,
       a.justification, 'https://example.org/documents/' || d.doc_id AS doc_url, d.doc_id
FROM {compliance_docs} d
LEFT JOIN owners o ON o.team_ids = d.team_ids
JOIN {criterion_answers} a ON a.doc_id = d.doc_id
WHERE d.active AND a.active AND a.topic IS NOT NULL
