WITH d AS (SELECT DISTINCT * FROM team_extract),
c AS (SELECT *, count(*) OVER (PARTITION BY extracted_at, id) AS copies FROM d)
SELECT id, extracted_at, modified,
       CASE WHEN id IS NULL THEN 'null_id' WHEN copies > 1 THEN 'duplicate_id' WHEN modified IS NULL THEN 'null_modified'
            ELSE 'bad_modified' END AS reason
FROM c
WHERE id IS NULL OR copies > 1 OR modified IS NULL
   OR TRY_CAST(CASE WHEN regexp_matches(modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN modified ELSE modified || 'Z' END AS TIMESTAMPTZ) IS NULL
