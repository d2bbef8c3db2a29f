SELECT a.activity_id, CASE WHEN a.dpia_needed THEN 'Yes' WHEN NOT a.dpia_needed THEN 'No' ELSE 'Not assessed' END AS dpia_need, CASE WHEN a.dpia_needed THEN coalesce(a.dpia_ref, '(DPIA needed, reference missing)') WHEN NOT a.dpia_needed THEN '(DPIA not relevant)' ELSE '(DPIA need unknown)' END AS dpia_reference FROM processing_activities a
