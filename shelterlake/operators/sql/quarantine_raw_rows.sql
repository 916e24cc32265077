-- Reasons each export line is quarantined or flagged.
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
c AS (
  SELECT row_order, array_to_string(list_transform(regexp_extract_all(lower(nullif(regexp_replace(animal_type, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), '\P{L}*\p{L}*'), lambda p: regexp_extract(p, '^\P{L}*', 0) || upper(left(regexp_extract(p, '\p{L}.*$', 0), 1)) || substr(regexp_extract(p, '\p{L}.*$', 0), 2)), '') AS animal_type, nullif(regexp_replace(intake_datetime, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS i_txt,
    nullif(regexp_replace(outcome_datetime, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS o_txt, nullif(regexp_replace(age_upon_intake, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS age
  FROM raw
),
p AS (SELECT DISTINCT ON (row_order) *, CASE WHEN regexp_full_match(i_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(i_txt, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(i_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(i_txt, '%m/%d/%Y %I:%M:%S %p') END AS i_ts, CASE WHEN regexp_full_match(o_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o_txt, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(o_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(o_txt, '%m/%d/%Y %I:%M:%S %p') END AS o_ts, CASE WHEN regexp_matches(lower(age), '^([0-9]+)\s+(\w+)') THEN CASE WHEN contains(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 2), 'day') THEN TRY_CAST(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) WHEN contains(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 2), 'week') THEN TRY_CAST(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 7 WHEN contains(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 2), 'month') THEN TRY_CAST(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 30 WHEN contains(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 2), 'year') THEN TRY_CAST(regexp_extract(lower(age), '^([0-9]+)\s+(\w+)', 1) AS INTEGER) * 365 END END AS days FROM c)
SELECT row_order,
  list_filter([
    CASE WHEN animal_type IS NULL THEN 'type_missing' END,
    CASE WHEN animal_type IS NOT NULL AND animal_type NOT IN ('Dog', 'Cat') THEN 'type_out_of_scope' END,
    CASE WHEN i_txt IS NOT NULL AND i_ts IS NULL THEN 'intake_unparsed' END,
    CASE WHEN o_txt IS NOT NULL AND o_ts IS NULL THEN 'outcome_unparsed' END,
    CASE WHEN age IS NOT NULL AND days IS NULL THEN 'age_unparsed' END,
    CASE WHEN o_ts < i_ts THEN 'outcome_before_intake' END
  ], lambda x: x IS NOT NULL) AS reasons,
  animal_type IS NULL OR animal_type NOT IN ('Dog', 'Cat') AS quarantined
FROM p
