WITH cur_person AS (SELECT DISTINCT * FROM person_extract WHERE extracted_at = (SELECT max(extracted_at) FROM person_extract))
SELECT person_key, start_date, CAST(date_diff('day', start_date, DATE '2025-01-01') AS INTEGER) AS tenure_days,
       round(date_diff('day', start_date, DATE '2025-01-01') / 365.0, 1) AS tenure_years
FROM cur_person
