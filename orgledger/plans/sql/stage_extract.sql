SELECT *, CAST(CASE WHEN regexp_matches(modified, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN modified ELSE modified || 'Z' END AS TIMESTAMPTZ) AS modified_ts
FROM team_extract
