-- uses: staging
o AS (
  SELECT source_row_id, animal_id, intake_datetime,
    row_number() OVER w AS stay_number,
    lag(outcome_type) OVER w AS previous_outcome_type,
    lag(outcome_datetime) OVER w AS prev_out,
    row_number() OVER w > 1 AS has_prev
  FROM staging WHERE animal_id IS NOT NULL
  WINDOW w AS (PARTITION BY animal_id ORDER BY intake_datetime ASC NULLS LAST, source_row_id)
)
SELECT source_row_id, animal_id, CAST(stay_number AS INTEGER) AS stay_number, previous_outcome_type,
  CAST(floor((epoch(intake_datetime) - epoch(prev_out)) / 86400) AS INTEGER) AS days_since_previous_outcome,
  coalesce(previous_outcome_type = 'Adoption', false) AS returned_after_adoption
FROM o
