WITH team_runs AS (
    SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM team_extract)
),
team_d AS (SELECT DISTINCT * FROM team_extract WHERE id IS NOT NULL),
team_per AS (
    SELECT r.n, d.id, count(*) AS copies, any_value({'id': d.id, 'name': d.name, 'status': d.status, 'team_type': d.team_type, 'area_id': d.area_id, 'cluster_ids': d.cluster_ids, 'members': d.members, 'cost_center': d.cost_center, 'modified': d.modified, 'extracted_at': d.extracted_at}) AS row,
           any_value(TRY_CAST(CASE WHEN regexp_matches(d.modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN d.modified ELSE d.modified || 'Z' END
                              AS TIMESTAMPTZ)) AS upd
    FROM team_d d JOIN team_runs r ON r.run_at = d.extracted_at
    GROUP BY r.n, d.id
),
team_grid AS (
    SELECT k.id, k.n, r.run_at, p.id IS NOT NULL AS present,
           CASE WHEN p.copies = 1 THEN p.upd END AS upd, CASE WHEN p.copies = 1 THEN p.row END AS row
    FROM (SELECT id, unnest(range(1, (SELECT max(n) FROM team_runs) + 1)) AS n FROM (SELECT DISTINCT id FROM team_d)) k
    JOIN team_runs r ON r.n = k.n
    LEFT JOIN team_per p ON p.id = k.id AND p.n = k.n
),
team_state AS (
    WITH RECURSIVE s(n, id, versions, open_vid, open_from) AS (
        SELECT g.n, g.id,
               CASE WHEN g.upd IS NOT NULL
                    THEN [{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}]
                    ELSE list_filter([{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}], lambda x: false) END,
               CASE WHEN g.upd IS NOT NULL THEN md5(g.id || '|' || epoch_us(g.upd)) END,
               g.upd
        FROM team_grid g WHERE g.n = 1
        UNION ALL
        SELECT g.n, s.id,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN list_append(
                           list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                              THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                              ELSE x END),
                           {'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row})
                    ELSE list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                         THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                         ELSE x END) END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN md5(g.id || '|' || epoch_us(g.upd))
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_vid END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN g.upd
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_from END
        FROM s JOIN team_grid g ON g.id = s.id AND g.n = s.n + 1
    )
    SELECT * FROM s
),
team_versions AS (
    SELECT st.n AS step, st.id, v.vid, v.vf, v.vt, v.row
    FROM (SELECT n, id, unnest(versions) AS v FROM team_state) st
),
area_runs AS (
    SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM area_extract)
),
area_d AS (SELECT DISTINCT * FROM area_extract WHERE id IS NOT NULL),
area_per AS (
    SELECT r.n, d.id, count(*) AS copies, any_value({'id': d.id, 'name': d.name, 'status': d.status, 'area_type': d.area_type, 'members': d.members, 'modified': d.modified, 'extracted_at': d.extracted_at}) AS row,
           any_value(TRY_CAST(CASE WHEN regexp_matches(d.modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN d.modified ELSE d.modified || 'Z' END
                              AS TIMESTAMPTZ)) AS upd
    FROM area_d d JOIN area_runs r ON r.run_at = d.extracted_at
    GROUP BY r.n, d.id
),
area_grid AS (
    SELECT k.id, k.n, r.run_at, p.id IS NOT NULL AS present,
           CASE WHEN p.copies = 1 THEN p.upd END AS upd, CASE WHEN p.copies = 1 THEN p.row END AS row
    FROM (SELECT id, unnest(range(1, (SELECT max(n) FROM area_runs) + 1)) AS n FROM (SELECT DISTINCT id FROM area_d)) k
    JOIN area_runs r ON r.n = k.n
    LEFT JOIN area_per p ON p.id = k.id AND p.n = k.n
),
area_state AS (
    WITH RECURSIVE s(n, id, versions, open_vid, open_from) AS (
        SELECT g.n, g.id,
               CASE WHEN g.upd IS NOT NULL
                    THEN [{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}]
                    ELSE list_filter([{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}], lambda x: false) END,
               CASE WHEN g.upd IS NOT NULL THEN md5(g.id || '|' || epoch_us(g.upd)) END,
               g.upd
        FROM area_grid g WHERE g.n = 1
        UNION ALL
        SELECT g.n, s.id,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN list_append(
                           list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                              THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                              ELSE x END),
                           {'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row})
                    ELSE list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                         THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                         ELSE x END) END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN md5(g.id || '|' || epoch_us(g.upd))
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_vid END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN g.upd
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_from END
        FROM s JOIN area_grid g ON g.id = s.id AND g.n = s.n + 1
    )
    SELECT * FROM s
),
area_versions AS (
    SELECT st.n AS step, st.id, v.vid, v.vf, v.vt, v.row
    FROM (SELECT n, id, unnest(versions) AS v FROM area_state) st
),
person_runs AS (
    SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM person_extract)
),
person_d AS (SELECT DISTINCT * FROM person_extract WHERE id IS NOT NULL),
person_per AS (
    SELECT r.n, d.id, count(*) AS copies, any_value({'id': d.id, 'person_key': d.person_key, 'name': d.name, 'start_date': d.start_date, 'resource_type': d.resource_type, 'modified': d.modified, 'extracted_at': d.extracted_at}) AS row,
           any_value(TRY_CAST(CASE WHEN regexp_matches(d.modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN d.modified ELSE d.modified || 'Z' END
                              AS TIMESTAMPTZ)) AS upd
    FROM person_d d JOIN person_runs r ON r.run_at = d.extracted_at
    GROUP BY r.n, d.id
),
person_grid AS (
    SELECT k.id, k.n, r.run_at, p.id IS NOT NULL AS present,
           CASE WHEN p.copies = 1 THEN p.upd END AS upd, CASE WHEN p.copies = 1 THEN p.row END AS row
    FROM (SELECT id, unnest(range(1, (SELECT max(n) FROM person_runs) + 1)) AS n FROM (SELECT DISTINCT id FROM person_d)) k
    JOIN person_runs r ON r.n = k.n
    LEFT JOIN person_per p ON p.id = k.id AND p.n = k.n
),
person_state AS (
    WITH RECURSIVE s(n, id, versions, open_vid, open_from) AS (
        SELECT g.n, g.id,
               CASE WHEN g.upd IS NOT NULL
                    THEN [{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}]
                    ELSE list_filter([{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}], lambda x: false) END,
               CASE WHEN g.upd IS NOT NULL THEN md5(g.id || '|' || epoch_us(g.upd)) END,
               g.upd
        FROM person_grid g WHERE g.n = 1
        UNION ALL
        SELECT g.n, s.id,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN list_append(
                           list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                              THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                              ELSE x END),
                           {'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row})
                    ELSE list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                         THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                         ELSE x END) END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN md5(g.id || '|' || epoch_us(g.upd))
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_vid END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN g.upd
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_from END
        FROM s JOIN person_grid g ON g.id = s.id AND g.n = s.n + 1
    )
    SELECT * FROM s
),
person_versions AS (
    SELECT st.n AS step, st.id, v.vid, v.vf, v.vt, v.row
    FROM (SELECT n, id, unnest(versions) AS v FROM person_state) st
),
cluster_runs AS (
    SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM cluster_extract)
),
cluster_d AS (SELECT DISTINCT * FROM cluster_extract WHERE id IS NOT NULL),
cluster_per AS (
    SELECT r.n, d.id, count(*) AS copies, any_value({'id': d.id, 'name': d.name, 'area_id': d.area_id, 'description': d.description, 'modified': d.modified, 'extracted_at': d.extracted_at}) AS row,
           any_value(TRY_CAST(CASE WHEN regexp_matches(d.modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN d.modified ELSE d.modified || 'Z' END
                              AS TIMESTAMPTZ)) AS upd
    FROM cluster_d d JOIN cluster_runs r ON r.run_at = d.extracted_at
    GROUP BY r.n, d.id
),
cluster_grid AS (
    SELECT k.id, k.n, r.run_at, p.id IS NOT NULL AS present,
           CASE WHEN p.copies = 1 THEN p.upd END AS upd, CASE WHEN p.copies = 1 THEN p.row END AS row
    FROM (SELECT id, unnest(range(1, (SELECT max(n) FROM cluster_runs) + 1)) AS n FROM (SELECT DISTINCT id FROM cluster_d)) k
    JOIN cluster_runs r ON r.n = k.n
    LEFT JOIN cluster_per p ON p.id = k.id AND p.n = k.n
),
cluster_state AS (
    WITH RECURSIVE s(n, id, versions, open_vid, open_from) AS (
        SELECT g.n, g.id,
               CASE WHEN g.upd IS NOT NULL
                    THEN [{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}]
                    ELSE list_filter([{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}], lambda x: false) END,
               CASE WHEN g.upd IS NOT NULL THEN md5(g.id || '|' || epoch_us(g.upd)) END,
               g.upd
        FROM cluster_grid g WHERE g.n = 1
        UNION ALL
        SELECT g.n, s.id,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN list_append(
                           list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                              THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                              ELSE x END),
                           {'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row})
                    ELSE list_transform(s.versions, lambda x: CASE WHEN x.vid = s.open_vid AND (NOT g.present OR g.upd > s.open_from)
                                                         THEN {'vid': x.vid, 'vf': x.vf, 'vt': CASE WHEN NOT g.present THEN g.run_at ELSE g.upd END, 'row': x.row}
                                                         ELSE x END) END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN md5(g.id || '|' || epoch_us(g.upd))
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_vid END,
               CASE WHEN ((s.open_vid IS NOT NULL AND g.upd > s.open_from) OR (s.open_vid IS NULL AND g.upd IS NOT NULL))
                         AND NOT list_contains(list_transform(s.versions, lambda x: x.vid), md5(g.id || '|' || epoch_us(g.upd)))
                    THEN g.upd
                    WHEN s.open_vid IS NOT NULL AND (NOT g.present OR g.upd > s.open_from) THEN NULL
                    ELSE s.open_from END
        FROM s JOIN cluster_grid g ON g.id = s.id AND g.n = s.n + 1
    )
    SELECT * FROM s
),
cluster_versions AS (
    SELECT st.n AS step, st.id, v.vid, v.vf, v.vt, v.row
    FROM (SELECT n, id, unnest(versions) AS v FROM cluster_state) st
)
SELECT 'team' AS entity, id, vid AS version_id, vf AS valid_from, vt AS valid_to FROM team_versions WHERE step = (SELECT max(n) FROM team_runs)
UNION ALL
SELECT 'area' AS entity, id, vid AS version_id, vf AS valid_from, vt AS valid_to FROM area_versions WHERE step = (SELECT max(n) FROM area_runs)
UNION ALL
SELECT 'person' AS entity, id, vid AS version_id, vf AS valid_from, vt AS valid_to FROM person_versions WHERE step = (SELECT max(n) FROM person_runs)
UNION ALL
SELECT 'cluster' AS entity, id, vid AS version_id, vf AS valid_from, vt AS valid_to FROM cluster_versions WHERE step = (SELECT max(n) FROM cluster_runs)
