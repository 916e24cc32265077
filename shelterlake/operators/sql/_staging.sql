-- Staging of the current export as a chain of common table expressions.
WITH raw AS (
  SELECT
    row_order AS row_order,
    CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE animal_id END AS animal_id,
    CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE name END AS name,
    CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN breed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE breed END AS breed,
    CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE color END AS color,
    CASE WHEN sex_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE sex_upon_intake END AS sex_upon_intake,
    CASE WHEN age_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE age_upon_intake END AS age_upon_intake,
    CASE WHEN intake_datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE intake_datetime END AS intake_datetime,
    CASE WHEN outcome_datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE outcome_datetime END AS outcome_datetime,
    CASE WHEN intake_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE intake_type END AS intake_type,
    CASE WHEN intake_condition IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE intake_condition END AS intake_condition,
    CASE WHEN outcome_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE outcome_type END AS outcome_type,
    CASE WHEN outcome_subtype IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE outcome_subtype END AS outcome_subtype,
    CASE WHEN found_location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE found_location END AS found_location,
    age_upon_intake_years AS age_upon_intake_years,
    CASE WHEN age_upon_intake_age_group IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE age_upon_intake_age_group END AS age_upon_intake_age_group,
    intake_month AS intake_month,
    CASE WHEN intake_weekday IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE intake_weekday END AS intake_weekday,
    intake_hour AS intake_hour,
    time_in_shelter_days AS time_in_shelter_days,
    CASE WHEN date_of_birth IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE date_of_birth END AS date_of_birth,
    intake_year AS intake_year,
    CASE WHEN intake_monthyear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE intake_monthyear END AS intake_monthyear,
    age_upon_intake_days AS age_upon_intake_days,
    CASE WHEN sex_upon_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE sex_upon_outcome END AS sex_upon_outcome,
    CASE WHEN age_upon_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE age_upon_outcome END AS age_upon_outcome,
    CASE WHEN time_in_shelter IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE time_in_shelter END AS time_in_shelter
  FROM shelter_stays
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY row_order) AS source_row_id FROM raw
),
cleaned AS (
  SELECT source_row_id,
    nullif(regexp_replace(animal_id, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS animal_id,
    nullif(regexp_replace(name, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS name,
    nullif(regexp_replace(animal_type, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS animal_type,
    nullif(regexp_replace(breed, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS breed,
    nullif(regexp_replace(color, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS color,
    nullif(regexp_replace(sex_upon_intake, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sex_upon_intake,
    nullif(regexp_replace(age_upon_intake, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS age_upon_intake,
    nullif(regexp_replace(intake_datetime, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS intake_datetime,
    nullif(regexp_replace(outcome_datetime, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS outcome_datetime,
    nullif(regexp_replace(intake_type, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS intake_type,
    nullif(regexp_replace(intake_condition, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS intake_condition,
    nullif(regexp_replace(outcome_type, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS outcome_type,
    nullif(regexp_replace(outcome_subtype, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS outcome_subtype
  FROM numbered
),
titled AS (
  SELECT source_row_id,
    animal_id,
    name,
    array_to_string(list_transform(regexp_extract_all(lower(animal_type), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS animal_type,
    array_to_string(list_transform(regexp_extract_all(lower(breed), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS breed,
    array_to_string(list_transform(regexp_extract_all(lower(color), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS color,
    array_to_string(list_transform(regexp_extract_all(lower(sex_upon_intake), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS sex_upon_intake,
    age_upon_intake,
    intake_datetime,
    outcome_datetime,
    array_to_string(list_transform(regexp_extract_all(lower(intake_type), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS intake_type,
    array_to_string(list_transform(regexp_extract_all(lower(intake_condition), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS intake_condition,
    array_to_string(list_transform(regexp_extract_all(lower(outcome_type), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS outcome_type,
    array_to_string(list_transform(regexp_extract_all(lower(outcome_subtype), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS outcome_subtype
  FROM cleaned
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(intake_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(intake_datetime, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(intake_datetime, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(intake_datetime, '%m/%d/%Y %I:%M:%S %p') END AS intake_ts, CASE WHEN regexp_full_match(outcome_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(outcome_datetime, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(outcome_datetime, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(outcome_datetime, '%m/%d/%Y %I:%M:%S %p') END AS outcome_ts,
    CASE WHEN regexp_matches(lower(age_upon_intake), '^([0-9]+)\s+(\w+)') THEN CASE WHEN contains(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 2), 'day') THEN TRY_CAST(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) WHEN contains(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 2), 'week') THEN TRY_CAST(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 7 WHEN contains(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 2), 'month') THEN TRY_CAST(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 30 WHEN contains(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 2), 'year') THEN TRY_CAST(regexp_extract(lower(age_upon_intake), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 365 END END AS age_days
  FROM titled
  WHERE animal_type IN ('Dog', 'Cat')
),
staging AS (
  SELECT CAST(source_row_id AS BIGINT) AS source_row_id, animal_id, name, animal_type, breed, color, sex_upon_intake,
    age_upon_intake, intake_ts AS intake_datetime, outcome_ts AS outcome_datetime, intake_type, intake_condition,
    outcome_type, outcome_subtype, CAST(age_days AS INTEGER) AS age_in_days, CASE WHEN age_days < 180 THEN 'baby' WHEN age_days < 730 THEN 'young' WHEN age_days < 2920 THEN 'adult' WHEN age_days IS NOT NULL THEN 'senior' END AS age_bucket,
    CASE WHEN outcome_ts >= intake_ts THEN CAST(floor((epoch(outcome_ts) - epoch(intake_ts)) / 86400) AS INTEGER) END
      AS length_of_stay_days,
    name IS NOT NULL AS has_name,
    coalesce(animal_type = 'Dog', false) AS is_dog,
    coalesce(animal_type = 'Cat', false) AS is_cat,
    coalesce(outcome_type = 'Adoption', false) AS is_adopted,
    coalesce(outcome_type = 'Transfer', false) AS is_transferred,
    coalesce(outcome_type IN ('Died', 'Euthanasia'), false) AS is_died_or_euthanized,
    CAST(year(intake_ts) AS INTEGER) AS intake_year, CAST(month(intake_ts) AS INTEGER) AS intake_month,
    CAST(day(intake_ts) AS INTEGER) AS intake_day, CAST(isodow(intake_ts) - 1 AS INTEGER) AS intake_dayofweek,
    coalesce(isodow(intake_ts) >= 6, false) AS intake_is_weekend,
    CAST(year(outcome_ts) AS INTEGER) AS outcome_year, CAST(month(outcome_ts) AS INTEGER) AS outcome_month,
    CAST(day(outcome_ts) AS INTEGER) AS outcome_day, CAST(isodow(outcome_ts) - 1 AS INTEGER) AS outcome_dayofweek,
    coalesce(isodow(outcome_ts) >= 6, false) AS outcome_is_weekend
  FROM typed
)
