SELECT l.activity_id, l.doc_id, 'E' || d.number AS doc_no
FROM (SELECT DISTINCT activity_id, doc_id FROM doc_activity_links) l
LEFT JOIN (SELECT doc_id, number FROM compliance_docs WHERE active) d ON d.doc_id = l.doc_id
ORDER BY doc_no DESC NULLS LAST
