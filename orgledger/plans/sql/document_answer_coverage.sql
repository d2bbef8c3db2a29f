WITH docs AS (SELECT doc_id, min(number) AS number FROM compliance_docs WHERE active GROUP BY 1),
crit AS (
    SELECT doc_id, requirement_no, criterion_id, bool_or(coalesce(met, false)) AS m, bool_or(coalesce(documented, false)) AS d,
           bool_or(coalesce(met AND documented, false)) AS b
    FROM criterion_answers WHERE active GROUP BY ALL
)
SELECT docs.doc_id, 'E' || docs.number AS doc_no, count(c.doc_id) AS criteria,
       count(c.doc_id) FILTER (WHERE c.m) AS met, count(c.doc_id) FILTER (WHERE c.d) AS documented,
       count(c.doc_id) - count(c.doc_id) FILTER (WHERE c.b) AS open_criteria
FROM docs LEFT JOIN crit c ON c.doc_id = docs.doc_id GROUP BY docs.doc_id, docs.number
