-- uses: staging
g AS (
  SELECT CASE WHEN grouping(animal_type, age_bucket) = 0 THEN 'bucket' WHEN grouping(animal_type, age_bucket) = 1 THEN 'species' ELSE 'total' END AS level,
    animal_type, age_bucket, count(*) AS total_pets, count(*) FILTER (WHERE is_adopted) AS adopted_count
  FROM staging GROUP BY ROLLUP (animal_type, age_bucket)
)
SELECT level, animal_type, age_bucket, CAST(total_pets AS BIGINT) AS total_pets, CAST(adopted_count AS BIGINT) AS adopted_count,
  CASE WHEN total_pets <> 0 THEN CAST((2 * CAST(adopted_count AS BIGINT) * 10000 + total_pets) // (2 * total_pets) AS DOUBLE) / 10000 END AS adoption_rate
FROM g
