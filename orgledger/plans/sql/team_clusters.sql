WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_cluster AS (SELECT DISTINCT * FROM cluster_extract WHERE extracted_at = (SELECT max(extracted_at) FROM cluster_extract)),
listed AS (
    SELECT DISTINCT id AS team_id, name AS team_name, area_id, unnest(cluster_ids) AS cluster_id FROM cur_team
)
SELECT l.team_id, l.team_name, l.area_id, l.cluster_id, c.name AS cluster_name, c.area_id AS cluster_area_id,
       l.area_id = c.area_id AS same_area
FROM listed l LEFT JOIN cur_cluster c ON c.id = l.cluster_id
WHERE l.cluster_id IS NOT NULL
