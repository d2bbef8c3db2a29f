WITH l AS (SELECT DISTINCT * FROM doc_activity_links)
SELECT activity_id, count(*) AS links, count(DISTINCT doc_id) AS docs, CAST(sum(n_relevant) AS BIGINT) AS n_relevant,
       CAST(sum(n_documented) AS BIGINT) AS n_documented, CAST(sum(n_in_progress) AS BIGINT) AS n_in_progress,
       CAST(sum(n_not_started) AS BIGINT) AS n_not_started
FROM l GROUP BY activity_id
