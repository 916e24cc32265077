-- uses: staging
c AS (
SELECT 'staging.pet_features has rows' AS check_name, CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'animal_type is not null' AS check_name, CAST(count(*) FILTER (WHERE animal_type IS NULL) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'outcome_type is not null' AS check_name, CAST(count(*) FILTER (WHERE outcome_type IS NULL) AS BIGINT) AS bad_rows, 'warning' AS severity, 25 AS max_bad FROM staging
  UNION ALL SELECT 'animal_type contains only expected values' AS check_name, CAST(count(*) FILTER (WHERE animal_type IS NOT NULL AND animal_type NOT IN ('Dog', 'Cat')) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'length_of_stay_days is not negative' AS check_name, CAST(count(*) FILTER (WHERE length_of_stay_days < 0) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'outcome_datetime is not earlier than intake_datetime' AS check_name, CAST(count(*) FILTER (WHERE outcome_datetime < intake_datetime) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'is_adopted matches outcome_type' AS check_name, CAST(count(*) FILTER (WHERE outcome_type IS NOT NULL AND (outcome_type = 'Adoption') <> coalesce(is_adopted, false)) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'is_transferred matches outcome_type' AS check_name, CAST(count(*) FILTER (WHERE outcome_type IS NOT NULL AND (outcome_type = 'Transfer') <> coalesce(is_transferred, false)) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
  UNION ALL SELECT 'is_died_or_euthanized matches outcome_type' AS check_name, CAST(count(*) FILTER (WHERE outcome_type IS NOT NULL AND (outcome_type IN ('Died', 'Euthanasia')) <> coalesce(is_died_or_euthanized, false)) AS BIGINT) AS bad_rows, 'error' AS severity, 0 AS max_bad FROM staging
)
SELECT check_name, bad_rows, severity, bad_rows <= max_bad AS passed,
  CASE WHEN bad_rows <= max_bad THEN 'PASS' WHEN severity = 'warning' THEN 'WARN' ELSE 'FAIL' END AS status
FROM c
