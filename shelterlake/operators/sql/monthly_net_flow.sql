-- uses: staging
e AS (
  SELECT intake_year AS year, intake_month AS month, animal_type, 1 AS i, 0 AS o FROM staging
  UNION ALL SELECT outcome_year, outcome_month, animal_type, 0, 1 FROM staging
)
SELECT year, month, animal_type, CAST(sum(i) AS BIGINT) AS intakes, CAST(sum(o) AS BIGINT) AS outcomes,
  CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM e WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
