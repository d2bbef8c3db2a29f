WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
directory AS (
    SELECT t.name AS team_name, a.name AS area_name, t.team_type, t.status AS team_status,
           a.status AS area_status, t.id AS team_id, t.area_id
    FROM cur_team t LEFT JOIN cur_area a ON t.area_id = a.id
),
doc_rows AS (SELECT *, row_number() OVER () AS rid, array_to_string(team_ids, ', ') AS txt FROM compliance_docs WHERE active),
doc_hits AS (
    SELECT d.rid, t.team_id, t.team_name, t.area_name
    FROM doc_rows d JOIN directory t ON d.txt LIKE '%' || t.team_id || '%'
),
doc_teams AS (
    SELECT d.*, h.team_id, h.team_name, h.area_name
    FROM doc_rows d LEFT JOIN doc_hits h ON h.rid = d.rid
)
SELECT doc_id, number, team_id, team_name, area_name FROM doc_teams
