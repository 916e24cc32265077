-- uses: staging
real AS (SELECT * FROM staging WHERE animal_id IS NOT NULL AND animal_id <> 'A000000000'
         QUALIFY row_number() OVER (PARTITION BY animal_id, intake_datetime ORDER BY source_row_id) = 1),
h AS (
  SELECT animal_type, lag(outcome_type) OVER w AS prev_type, lag(outcome_datetime) OVER w AS prev_out
  FROM real WINDOW w AS (PARTITION BY animal_id ORDER BY intake_datetime ASC NULLS LAST, source_row_id)
),
a AS (SELECT animal_type, year(outcome_datetime) AS y, count(*) AS adoptions FROM real
      WHERE outcome_type = 'Adoption' AND outcome_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT animal_type, year(prev_out) AS y, count(*) AS returned FROM h
      WHERE prev_type = 'Adoption' AND prev_out IS NOT NULL GROUP BY 1, 2)
SELECT a.animal_type, CAST(a.y AS INTEGER) AS adoption_year, CAST(a.adoptions AS BIGINT) AS adoptions,
  CAST(coalesce(r.returned, 0) AS BIGINT) AS returned,
  CASE WHEN a.adoptions <> 0 THEN CAST((2 * CAST(coalesce(r.returned, 0) AS BIGINT) * 10000 + a.adoptions) // (2 * a.adoptions) AS DOUBLE) / 10000 END AS return_rate
FROM a LEFT JOIN r ON a.animal_type = r.animal_type AND a.y = r.y
ORDER BY 1, 2
