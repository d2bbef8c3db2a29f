-- Teams of the latest extract run with the names of their areas.
WITH teams AS (
    SELECT DISTINCT id, name, area_id FROM {team_extract}
    WHERE extracted_at = (SELECT max(extracted_at) FROM {team_extract})
),
areas AS (
    SELECT DISTINCT id, name FROM {area_extract}
    WHERE extracted_at = (SELECT max(extracted_at) FROM {area_extract})
),
directory AS (
    SELECT t.id AS team_id, t.name AS team_name, a.name AS area_name FROM teams t LEFT JOIN areas a ON t.area_id = a.id
),
activities AS (
    SELECT *, try_cast(try_parse_json(systems) AS array<variant>) AS system_list FROM {processing_activities} WHERE active
),
own_teams AS (
    SELECT activity_id, nullif(array_join(array_sort(collect_set(team_name)), ', '), '') AS teams,
           nullif(array_join(array_sort(collect_set(area_name)), ', '), '') AS team_areas
    FROM (SELECT activity_id, explode(team_ids) AS member FROM activities) JOIN directory ON team_id = member
    GROUP BY activity_id
),
links AS (SELECT DISTINCT activity_id, doc_id FROM {doc_activity_links}),
documents AS (SELECT * FROM {compliance_docs} WHERE active),
linked AS (
    SELECT activity_id, nullif(array_join(array_sort(collect_set('E' || number)), ', '), '') AS doc_nos
    FROM links JOIN documents USING (doc_id) GROUP BY activity_id
),
linked_teams AS (
    SELECT activity_id, nullif(array_join(array_sort(collect_set(team_name)), ', '), '') AS doc_teams,
           nullif(array_join(array_sort(collect_set(area_name)), ', '), '') AS doc_areas
    FROM links JOIN (SELECT DISTINCT doc_id, explode(team_ids) AS member FROM documents) USING (doc_id)
    JOIN directory ON team_id = member
    GROUP BY activity_id
),
-- Names of systems are scalars; each is listed once for every entry in the team list.
system_names AS (
    SELECT *, filter(transform(system_list, s ->
                  CASE WHEN schema_of_variant(try_variant_get(s, '$.shortName', 'variant')) RLIKE '^(OBJECT|ARRAY)' THEN NULL
                       ELSE try_variant_get(s, '$.shortName', 'string') END), n -> n IS NOT NULL) AS names
    FROM activities WHERE size(system_list) > 0
)
SELECT 'B' || a.number AS activity_no, a.department, get(a.sections, 0).name AS section, teams, team_areas, doc_nos,
       doc_teams, doc_areas, a.name AS activity_name, a.purpose, a.status,
       CASE WHEN size(names) > 0
            THEN array_join(flatten(array_repeat(names, greatest(coalesce(size(a.team_ids), 0), 1))), ', ') END AS systems,
       CASE WHEN a.dpia_needed THEN 'Yes' WHEN NOT a.dpia_needed THEN 'No' ELSE 'Not assessed' END AS dpia_need,
       CASE WHEN a.dpia_needed THEN coalesce(a.dpia_ref, '(DPIA needed, reference missing)')
            WHEN NOT a.dpia_needed THEN '(DPIA not relevant)' ELSE '(DPIA need unknown)' END AS dpia_reference, a.number,
       'https://example.org/purposes/' || a.purpose_code || '/' || a.activity_id AS catalog_url,
       'https://example.org/documents?activity=' || a.activity_id AS compliance_url
FROM system_names a
LEFT JOIN own_teams USING (activity_id)
LEFT JOIN linked USING (activity_id)
LEFT JOIN linked_teams USING (activity_id)
