-- uses: staging
r AS (
  SELECT animal_type, CAST(intake_datetime AS DATE) AS in_d, CAST(outcome_datetime AS DATE) AS out_d
  FROM staging WHERE intake_datetime IS NOT NULL
),
cal AS (
  SELECT CAST(d AS DATE) AS date, s.animal_type
  FROM (SELECT unnest(generate_series(min(in_d), max(in_d), INTERVAL 1 DAY)) AS d FROM r),
       (VALUES ('Dog'), ('Cat')) s(animal_type)
)
SELECT c.date, c.animal_type,
  CAST((SELECT count(*) FROM r WHERE r.animal_type = c.animal_type AND r.in_d = c.date) AS BIGINT) AS intakes,
  CAST((SELECT count(*) FROM r WHERE r.animal_type = c.animal_type AND r.out_d = c.date) AS BIGINT) AS outcomes,
  CAST((SELECT count(*) FROM r WHERE r.animal_type = c.animal_type AND r.in_d <= c.date AND (r.out_d IS NULL OR r.out_d > c.date)) AS BIGINT) AS in_care
FROM cal c ORDER BY 1, 2
