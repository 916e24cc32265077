-- uses: staging
g AS (
  SELECT animal_type, breed, count(*) AS total_pets, count(*) FILTER (WHERE is_adopted) AS adopted_count,
    sum(length_of_stay_days) AS stay_sum, count(length_of_stay_days) AS stay_count
  FROM staging WHERE breed IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT animal_type, breed, CAST(total_pets AS BIGINT) AS total_pets, CAST(adopted_count AS BIGINT) AS adopted_count,
  CASE WHEN total_pets <> 0 THEN CAST((2 * CAST(adopted_count AS BIGINT) * 10000 + total_pets) // (2 * total_pets) AS DOUBLE) / 10000 END AS adoption_rate, CASE WHEN stay_count <> 0 THEN CAST((2 * CAST(stay_sum AS BIGINT) * 100 + stay_count) // (2 * stay_count) AS DOUBLE) / 100 END AS avg_length_of_stay_days
FROM g ORDER BY adoption_rate DESC, animal_type, breed
