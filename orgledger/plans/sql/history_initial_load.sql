WITH first AS (
    SELECT DISTINCT * FROM team_extract
    WHERE extracted_at = (SELECT min(extracted_at) FROM team_extract) AND id IS NOT NULL
),
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies,
           TRY_CAST(CASE WHEN regexp_matches(modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN modified ELSE modified || 'Z' END
                    AS TIMESTAMPTZ) AS upd
    FROM first
)
SELECT id, name, status, team_type, area_id, members, modified, extracted_at,
       md5(id || '|' || epoch_us(upd)) AS version_id, upd AS version_updated_at, upd AS valid_from,
       NULL::TIMESTAMPTZ AS valid_to
FROM keyed WHERE copies = 1 AND upd IS NOT NULL
