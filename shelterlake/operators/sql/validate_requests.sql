-- Problems of each distinct scoring request.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM adoption_requests),
e AS (
  SELECT request_id, list_filter([
    CASE WHEN animal_type IS NULL THEN 'animal_type' END,
    CASE WHEN breed_group IS NULL THEN 'breed_group' END,
    CASE WHEN is_mix IS NULL THEN 'is_mix' END,
    CASE WHEN color_primary IS NULL THEN 'color_primary' END,
    CASE WHEN sex_upon_intake IS NULL THEN 'sex_upon_intake' END,
    CASE WHEN age_bucket IS NULL THEN 'age_bucket' END,
    CASE WHEN age_in_days IS NULL THEN 'age_in_days' END,
    CASE WHEN has_name IS NULL THEN 'has_name' END,
    CASE WHEN is_puppy_kitten IS NULL THEN 'is_puppy_kitten' END,
    CASE WHEN is_senior IS NULL THEN 'is_senior' END,
    CASE WHEN intake_type IS NULL THEN 'intake_type' END,
    CASE WHEN intake_condition IS NULL THEN 'intake_condition' END,
    CASE WHEN intake_year IS NULL THEN 'intake_year' END,
    CASE WHEN intake_month IS NULL THEN 'intake_month' END,
    CASE WHEN intake_day IS NULL THEN 'intake_day' END,
    CASE WHEN intake_dayofweek IS NULL THEN 'intake_dayofweek' END,
    CASE WHEN intake_is_weekend IS NULL THEN 'intake_is_weekend' END,
    CASE WHEN is_summer IS NULL THEN 'is_summer' END,
    CASE WHEN is_holiday_season IS NULL THEN 'is_holiday_season' END,
    CASE WHEN days_window IS NULL THEN 'days_window' END,
    CASE WHEN days_window IS NOT NULL AND days_window NOT IN (7, 14, 30, 60) THEN 'days_window' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM r
)
SELECT request_id, errors, len(errors) = 0 AS is_valid FROM e
