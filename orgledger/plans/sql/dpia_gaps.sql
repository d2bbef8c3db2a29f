SELECT activity_id, 'B' || number AS activity_no, department,
       CASE WHEN dpia_needed AND dpia_ref IS NULL THEN 'reference missing' ELSE 'need unknown' END AS gap
FROM processing_activities
WHERE active AND ((dpia_needed AND dpia_ref IS NULL) OR dpia_needed IS NULL)
