-- uses: staging
dim_animal AS (
  SELECT CAST(row_number() OVER (ORDER BY animal_type ASC NULLS LAST, sex_upon_intake ASC NULLS LAST, age_bucket ASC NULLS LAST) AS BIGINT) AS animal_key,
    animal_type, sex_upon_intake, age_bucket, is_dog, is_cat
  FROM (SELECT DISTINCT animal_type, sex_upon_intake, age_bucket, is_dog, is_cat FROM staging)
),
dim_breed AS (
  SELECT CAST(row_number() OVER (ORDER BY breed) AS BIGINT) AS breed_key, breed
  FROM (SELECT DISTINCT breed FROM staging WHERE breed IS NOT NULL)
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS time_key, outcome_year, outcome_month, outcome_day,
    CAST(isodow(full_date) - 1 AS INTEGER) AS outcome_dayofweek, isodow(full_date) >= 6 AS outcome_is_weekend, full_date
  FROM (SELECT DISTINCT outcome_year, outcome_month, outcome_day, make_date(outcome_year, outcome_month, outcome_day) AS full_date
        FROM staging WHERE outcome_year IS NOT NULL AND outcome_month IS NOT NULL AND outcome_day IS NOT NULL)
),
fact AS (
  SELECT s.source_row_id, a.animal_key, b.breed_key, t.time_key, s.intake_datetime, s.outcome_datetime, s.intake_type,
    s.intake_condition, s.outcome_type, s.outcome_subtype, s.length_of_stay_days, s.is_adopted, s.is_transferred,
    s.is_died_or_euthanized
  FROM staging s
  LEFT JOIN dim_animal a ON s.animal_type IS NOT DISTINCT FROM a.animal_type
    AND s.sex_upon_intake IS NOT DISTINCT FROM a.sex_upon_intake AND s.age_bucket IS NOT DISTINCT FROM a.age_bucket
  LEFT JOIN dim_breed b ON s.breed = b.breed
  LEFT JOIN dim_time t ON s.outcome_year = t.outcome_year AND s.outcome_month = t.outcome_month AND s.outcome_day = t.outcome_day
)
SELECT t.outcome_year, t.outcome_month, CAST(count(*) AS BIGINT) AS total_adoptions
FROM fact f JOIN dim_time t ON f.time_key = t.time_key
WHERE f.outcome_type = 'Adoption'
GROUP BY 1, 2 ORDER BY 1, 2
