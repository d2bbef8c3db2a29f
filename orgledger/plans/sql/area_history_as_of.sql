WITH runs AS (
    SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM area_extract)
),
d AS (SELECT DISTINCT * FROM area_extract WHERE id IS NOT NULL),
per AS (
    SELECT r.n, d.id, count(*) AS copies, any_value({'id': d.id, 'name': d.name, 'status': d.status, 'area_type': d.area_type, 'members': d.members, 'modified': d.modified, 'extracted_at': d.extracted_at}) AS row,
           any_value(TRY_CAST(CASE WHEN regexp_matches(d.modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN d.modified ELSE d.modified || 'Z' END
                              AS TIMESTAMPTZ)) AS upd
    FROM d d JOIN runs r ON r.run_at = d.extracted_at
    GROUP BY r.n, d.id
),
grid AS (
    SELECT k.id, k.n, r.run_at, p.id IS NOT NULL AS present,
           CASE WHEN p.copies = 1 THEN p.upd END AS upd, CASE WHEN p.copies = 1 THEN p.row END AS row
    FROM (SELECT id, unnest(range(1, (SELECT max(n) FROM runs) + 1)) AS n FROM (SELECT DISTINCT id FROM d)) k
    JOIN runs r ON r.n = k.n
    LEFT JOIN per p ON p.id = k.id AND p.n = k.n
),
state AS (
    WITH RECURSIVE s(n, id, versions, open_vid, open_from) AS (
        SELECT g.n, g.id,
               CASE WHEN g.upd IS NOT NULL
                    THEN [{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}]
                    ELSE list_filter([{'vid': md5(g.id || '|' || epoch_us(g.upd)), 'vf': g.upd, 'vt': NULL::TIMESTAMPTZ, 'row': g.row}], lambda x: false) END,
               CASE WHEN g.upd IS NOT NULL THEN md5(g.id || '|' || epoch_us(g.upd)) END,
               g.upd
        FROM grid g WHERE g.n = 1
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
        FROM s JOIN grid g ON g.id = s.id AND g.n = s.n + 1
    )
    SELECT * FROM s
),
versions AS (
    SELECT st.n AS step, st.id, v.vid, v.vf, v.vt, v.row
    FROM (SELECT n, id, unnest(versions) AS v FROM state) st
),
h AS (SELECT row.id AS id, row.name AS name, row.status AS status, row.area_type AS area_type, row.members AS members, row.modified AS modified, row.extracted_at AS extracted_at, vid AS version_id, vf AS version_updated_at, vf AS valid_from, vt AS valid_to
FROM versions WHERE step = (SELECT max(n) FROM runs))
SELECT id, name, status, area_type, members, version_id, valid_from, valid_to FROM h
WHERE valid_from <= TIMESTAMPTZ '2024-09-25 12:00:00+00' AND (valid_to IS NULL OR TIMESTAMPTZ '2024-09-25 12:00:00+00' < valid_to)
