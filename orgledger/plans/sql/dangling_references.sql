WITH cur_team AS (SELECT DISTINCT * FROM team_extract WHERE extracted_at = (SELECT max(extracted_at) FROM team_extract)),
cur_area AS (SELECT DISTINCT * FROM area_extract WHERE extracted_at = (SELECT max(extracted_at) FROM area_extract)),
cur_person AS (SELECT DISTINCT * FROM person_extract WHERE extracted_at = (SELECT max(extracted_at) FROM person_extract)),
team_p AS (
    SELECT *, CASE WHEN json_valid(members) AND json_type(members) = 'ARRAY'
                   THEN from_json(members, '["json"]') END AS arr
    FROM cur_team 
),
team_el AS (
    SELECT id, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
    FROM team_p
    WHERE arr IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(arr, lambda x: json_type(x) = 'OBJECT'
                                    AND len(json_keys(x)) <> len(list_distinct(json_keys(x))))), false)
),
refs AS (
    SELECT 'member' AS kind, id AS source_id, CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END AS missing_ref FROM team_el
    WHERE CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END IS NOT NULL AND CASE WHEN json_type(e, '$.ident') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(e, '$.ident') END NOT IN (SELECT person_key FROM cur_person WHERE person_key IS NOT NULL)
    UNION
    SELECT 'team_area', id, area_id FROM cur_team WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT id FROM cur_area)
    UNION
    SELECT 'doc_team', doc_id, elem FROM (SELECT doc_id, unnest(team_ids) AS elem FROM compliance_docs)
    WHERE elem IS NOT NULL AND elem NOT IN (SELECT id FROM cur_team)
    UNION
    SELECT 'activity_team', activity_id, elem FROM (SELECT activity_id, unnest(team_ids) AS elem FROM processing_activities)
    WHERE elem IS NOT NULL AND elem NOT IN (SELECT id FROM cur_team)
    UNION
    SELECT 'link_doc', activity_id, doc_id FROM doc_activity_links WHERE doc_id NOT IN (SELECT doc_id FROM compliance_docs)
    UNION
    SELECT 'link_activity', doc_id, activity_id FROM doc_activity_links
    WHERE activity_id NOT IN (SELECT activity_id FROM processing_activities)
)
SELECT DISTINCT kind, source_id, missing_ref FROM refs
