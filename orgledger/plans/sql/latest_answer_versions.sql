WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, requirement_no, criterion_id ORDER BY changed_at DESC, active DESC) AS rn,
           count(*) OVER (PARTITION BY doc_id, requirement_no, criterion_id) AS versions
    FROM criterion_answers
)
SELECT doc_id, requirement_no, criterion_id, criterion_status, met, documented, active, changed_at, versions
FROM ranked WHERE rn = 1
