-- uses: staging
g AS (SELECT min(source_row_id) AS source_row_id, animal_id, name, animal_type, breed, color, sex_upon_intake, age_upon_intake, intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype, age_in_days, age_bucket, length_of_stay_days, has_name, is_dog, is_cat, is_adopted, is_transferred, is_died_or_euthanized, intake_year, intake_month, intake_day, intake_dayofweek, intake_is_weekend, outcome_year, outcome_month, outcome_day, outcome_dayofweek, outcome_is_weekend FROM staging GROUP BY animal_id, name, animal_type, breed, color, sex_upon_intake, age_upon_intake, intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype, age_in_days, age_bucket, length_of_stay_days, has_name, is_dog, is_cat, is_adopted, is_transferred, is_died_or_euthanized, intake_year, intake_month, intake_day, intake_dayofweek, intake_is_weekend, outcome_year, outcome_month, outcome_day, outcome_dayofweek, outcome_is_weekend)
SELECT source_row_id, animal_id, name, animal_type, breed, color, sex_upon_intake, age_upon_intake, intake_datetime, outcome_datetime, intake_type, intake_condition, outcome_type, outcome_subtype, age_in_days, age_bucket, length_of_stay_days, has_name, is_dog, is_cat, is_adopted, is_transferred, is_died_or_euthanized, intake_year, intake_month, intake_day, intake_dayofweek, intake_is_weekend, outcome_year, outcome_month, outcome_day, outcome_dayofweek, outcome_is_weekend FROM g
