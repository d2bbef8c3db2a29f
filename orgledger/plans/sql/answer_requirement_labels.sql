SELECT a.doc_id, 'E' || d.number AS doc_no, 'K' || a.requirement_no || ' - ' || a.criterion_id AS criterion,
       a.met, a.documented,
       CASE WHEN a.met AND a.documented THEN 'Met and documented'
            WHEN NOT a.met AND a.documented THEN 'Not met, documented'
            WHEN NOT a.met AND NOT a.documented THEN 'Not met, not documented' END AS requirement_status
FROM criterion_answers a JOIN compliance_docs d ON d.doc_id = a.doc_id
WHERE a.active AND d.active
