WITH lt AS (SELECT max(extracted_at) AS t FROM team_extract),
pt AS (SELECT max(extracted_at) AS t FROM team_extract WHERE extracted_at < (SELECT t FROM lt)),
a AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM team_extract WHERE extracted_at = (SELECT t FROM pt)),
b AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM team_extract WHERE extracted_at = (SELECT t FROM lt))
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
            WHEN a.name IS NOT DISTINCT FROM b.name AND a.status IS NOT DISTINCT FROM b.status
             AND a.team_type IS NOT DISTINCT FROM b.team_type AND a.area_id IS NOT DISTINCT FROM b.area_id
             AND a.cluster_ids IS NOT DISTINCT FROM b.cluster_ids AND a.members IS NOT DISTINCT FROM b.members
             AND a.cost_center IS NOT DISTINCT FROM b.cost_center AND a.modified IS NOT DISTINCT FROM b.modified
            THEN 'same' ELSE 'changed' END AS change,
       a.modified AS modified_before, b.modified AS modified_after
FROM a FULL JOIN b ON a.id = b.id
