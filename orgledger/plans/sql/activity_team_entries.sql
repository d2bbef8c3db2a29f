WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
e AS (
    SELECT activity_id, CASE WHEN len(team_ids) > 0 THEN team_ids END AS ids FROM processing_activities WHERE active
),
x AS (
    SELECT activity_id, NULL::INTEGER AS pos, NULL::VARCHAR AS team_id FROM e WHERE ids IS NULL
    UNION ALL
    SELECT activity_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER), unnest(ids) FROM e WHERE ids IS NOT NULL
)
SELECT x.activity_id, x.pos, x.team_id, d.team_name, d.area_name FROM x LEFT JOIN directory d ON d.team_id = x.team_id
