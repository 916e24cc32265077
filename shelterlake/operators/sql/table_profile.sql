-- One row per raw column with its NULL count.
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
)
SELECT 1 AS position, 'row_order' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE row_order IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 2 AS position, 'animal_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE animal_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 3 AS position, 'name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 4 AS position, 'animal_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE animal_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 5 AS position, 'breed' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE breed IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 6 AS position, 'color' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 7 AS position, 'sex_upon_intake' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE sex_upon_intake IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 8 AS position, 'age_upon_intake' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE age_upon_intake IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 9 AS position, 'intake_datetime' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE intake_datetime IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 10 AS position, 'outcome_datetime' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE outcome_datetime IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 11 AS position, 'intake_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE intake_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 12 AS position, 'intake_condition' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE intake_condition IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 13 AS position, 'outcome_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE outcome_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 14 AS position, 'outcome_subtype' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE outcome_subtype IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 15 AS position, 'found_location' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE found_location IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 16 AS position, 'age_upon_intake_years' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE age_upon_intake_years IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 17 AS position, 'age_upon_intake_age_group' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE age_upon_intake_age_group IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 18 AS position, 'intake_month' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE intake_month IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 19 AS position, 'intake_weekday' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE intake_weekday IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 20 AS position, 'intake_hour' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE intake_hour IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 21 AS position, 'time_in_shelter_days' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE time_in_shelter_days IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 22 AS position, 'date_of_birth' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE date_of_birth IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 23 AS position, 'intake_year' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE intake_year IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 24 AS position, 'intake_monthyear' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE intake_monthyear IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 25 AS position, 'age_upon_intake_days' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE age_upon_intake_days IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 26 AS position, 'sex_upon_outcome' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE sex_upon_outcome IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 27 AS position, 'age_upon_outcome' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE age_upon_outcome IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 28 AS position, 'time_in_shelter' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE time_in_shelter IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM raw
