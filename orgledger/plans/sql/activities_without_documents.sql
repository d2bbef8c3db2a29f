WITH a AS (SELECT * FROM processing_activities WHERE active),
covered AS (
    SELECT DISTINCT l.activity_id FROM doc_activity_links l
    WHERE l.doc_id IN (SELECT doc_id FROM compliance_docs WHERE active)
)
SELECT a.activity_id, 'B' || a.number AS activity_no, a.name, a.department,
       (SELECT count(*) FROM doc_activity_links l WHERE l.activity_id = a.activity_id) AS links
FROM a WHERE a.activity_id NOT IN (SELECT activity_id FROM covered)
