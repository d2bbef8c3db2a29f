WITH cur_person AS (SELECT DISTINCT * FROM person_extract WHERE extracted_at = (SELECT max(extracted_at) FROM person_extract)),
v AS (SELECT person_key, gender, age_band, employment_type, count(*) AS n FROM hr_records WHERE person_key IS NOT NULL GROUP BY ALL),
k AS (SELECT person_key, CAST(sum(n) AS BIGINT) AS records, count(*) AS variants FROM v GROUP BY 1)
SELECT person_key, records, variants, person_key IN (SELECT person_key FROM cur_person) AS known
FROM k WHERE variants > 1 OR person_key NOT IN (SELECT person_key FROM cur_person)
