SELECT 'team_extract' AS source, s.extracted_at, s.row_count, s.ids, s.row_count - s.distinct_rows AS repeats, s.null_modified,
       (SELECT count(DISTINCT i.id) FROM team_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL
          AND (s.prev IS NULL OR i.id NOT IN (SELECT id FROM team_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL))) AS new_ids,
       CASE WHEN s.prev IS NULL THEN 0 ELSE (SELECT count(DISTINCT p.id) FROM team_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL
          AND p.id NOT IN (SELECT id FROM team_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL)) END AS gone_ids
FROM (
    SELECT r.extracted_at, count(*) AS row_count, count(DISTINCT r.id) AS ids,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM team_extract x WHERE x.extracted_at = r.extracted_at)) AS distinct_rows,
           count(*) FILTER (WHERE r.modified IS NULL) AS null_modified,
           (SELECT max(extracted_at) FROM team_extract y WHERE y.extracted_at < r.extracted_at) AS prev
    FROM team_extract r GROUP BY r.extracted_at
) s
UNION ALL
SELECT 'area_extract' AS source, s.extracted_at, s.row_count, s.ids, s.row_count - s.distinct_rows AS repeats, s.null_modified,
       (SELECT count(DISTINCT i.id) FROM area_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL
          AND (s.prev IS NULL OR i.id NOT IN (SELECT id FROM area_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL))) AS new_ids,
       CASE WHEN s.prev IS NULL THEN 0 ELSE (SELECT count(DISTINCT p.id) FROM area_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL
          AND p.id NOT IN (SELECT id FROM area_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL)) END AS gone_ids
FROM (
    SELECT r.extracted_at, count(*) AS row_count, count(DISTINCT r.id) AS ids,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM area_extract x WHERE x.extracted_at = r.extracted_at)) AS distinct_rows,
           count(*) FILTER (WHERE r.modified IS NULL) AS null_modified,
           (SELECT max(extracted_at) FROM area_extract y WHERE y.extracted_at < r.extracted_at) AS prev
    FROM area_extract r GROUP BY r.extracted_at
) s
UNION ALL
SELECT 'person_extract' AS source, s.extracted_at, s.row_count, s.ids, s.row_count - s.distinct_rows AS repeats, s.null_modified,
       (SELECT count(DISTINCT i.id) FROM person_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL
          AND (s.prev IS NULL OR i.id NOT IN (SELECT id FROM person_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL))) AS new_ids,
       CASE WHEN s.prev IS NULL THEN 0 ELSE (SELECT count(DISTINCT p.id) FROM person_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL
          AND p.id NOT IN (SELECT id FROM person_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL)) END AS gone_ids
FROM (
    SELECT r.extracted_at, count(*) AS row_count, count(DISTINCT r.id) AS ids,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM person_extract x WHERE x.extracted_at = r.extracted_at)) AS distinct_rows,
           count(*) FILTER (WHERE r.modified IS NULL) AS null_modified,
           (SELECT max(extracted_at) FROM person_extract y WHERE y.extracted_at < r.extracted_at) AS prev
    FROM person_extract r GROUP BY r.extracted_at
) s
UNION ALL
SELECT 'cluster_extract' AS source, s.extracted_at, s.row_count, s.ids, s.row_count - s.distinct_rows AS repeats, s.null_modified,
       (SELECT count(DISTINCT i.id) FROM cluster_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL
          AND (s.prev IS NULL OR i.id NOT IN (SELECT id FROM cluster_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL))) AS new_ids,
       CASE WHEN s.prev IS NULL THEN 0 ELSE (SELECT count(DISTINCT p.id) FROM cluster_extract p WHERE p.extracted_at = s.prev AND p.id IS NOT NULL
          AND p.id NOT IN (SELECT id FROM cluster_extract i WHERE i.extracted_at = s.extracted_at AND i.id IS NOT NULL)) END AS gone_ids
FROM (
    SELECT r.extracted_at, count(*) AS row_count, count(DISTINCT r.id) AS ids,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM cluster_extract x WHERE x.extracted_at = r.extracted_at)) AS distinct_rows,
           count(*) FILTER (WHERE r.modified IS NULL) AS null_modified,
           (SELECT max(extracted_at) FROM cluster_extract y WHERE y.extracted_at < r.extracted_at) AS prev
    FROM cluster_extract r GROUP BY r.extracted_at
) s
