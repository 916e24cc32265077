-- Header each staging field is read from, per export.
SELECT * FROM (VALUES
  ('current', 'animal_id', 'animal_id'),
  ('current', 'name', 'name'),
  ('current', 'animal_type', 'animal_type'),
  ('current', 'breed', 'breed'),
  ('current', 'color', 'color'),
  ('current', 'sex_upon_intake', 'sex_upon_intake'),
  ('current', 'age_upon_intake', 'age_upon_intake'),
  ('current', 'intake_datetime', 'intake_datetime'),
  ('current', 'outcome_datetime', 'outcome_datetime'),
  ('current', 'intake_type', 'intake_type'),
  ('current', 'intake_condition', 'intake_condition'),
  ('current', 'outcome_type', 'outcome_type'),
  ('current', 'outcome_subtype', 'outcome_subtype'),
  ('legacy', 'animal_id', 'animalid'),
  ('legacy', 'name', 'animal_name'),
  ('legacy', 'animal_type', 'type'),
  ('legacy', 'breed', 'breed'),
  ('legacy', 'color', 'color'),
  ('legacy', 'sex_upon_intake', 'sex_upon_outcome'),
  ('legacy', 'age_upon_intake', 'age_upon_outcome'),
  ('legacy', 'intake_datetime', 'datetime'),
  ('legacy', 'outcome_datetime', 'datetime_outcome'),
  ('legacy', 'intake_type', 'intake_type'),
  ('legacy', 'intake_condition', 'intake_condition'),
  ('legacy', 'outcome_type', 'outcome_type'),
  ('legacy', 'outcome_subtype', 'outcome_subtype')
) t(export, field, bound_header)
