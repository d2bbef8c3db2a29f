WITH l AS (SELECT DISTINCT * FROM doc_activity_links),
j AS (SELECT l.*, a.department FROM l JOIN processing_activities a ON a.activity_id = l.activity_id WHERE a.active)
SELECT department, count(DISTINCT activity_id) AS activities, count(*) AS links,
       CAST(sum(n_relevant) AS BIGINT) AS n_relevant, CAST(sum(n_documented) AS BIGINT) AS n_documented,
       CAST(sum(n_in_progress) AS BIGINT) AS n_in_progress, CAST(sum(n_not_started) AS BIGINT) AS n_not_started,
       CASE WHEN sum(n_relevant) <> 0 THEN sum(n_documented) / sum(n_relevant) END AS documented_share
FROM j GROUP BY department
