-- uses: staging
g AS (
  SELECT outcome_year, outcome_month, animal_type, count(*) AS total_pets,
    count(*) FILTER (WHERE is_adopted) AS adopted_count, count(*) FILTER (WHERE is_transferred) AS transferred_count,
    count(*) FILTER (WHERE is_died_or_euthanized) AS died_or_euthanized_count,
    sum(length_of_stay_days) AS stay_sum, count(length_of_stay_days) AS stay_count
  FROM staging
  WHERE outcome_year IS NOT NULL AND outcome_month IS NOT NULL AND animal_type IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT outcome_year, outcome_month, animal_type, CAST(total_pets AS BIGINT) AS total_pets,
  CAST(adopted_count AS BIGINT) AS adopted_count, CAST(transferred_count AS BIGINT) AS transferred_count,
  CAST(died_or_euthanized_count AS BIGINT) AS died_or_euthanized_count,
  CASE WHEN stay_count <> 0 THEN CAST((2 * CAST(stay_sum AS BIGINT) * 100 + stay_count) // (2 * stay_count) AS DOUBLE) / 100 END AS avg_length_of_stay_days,
  CASE WHEN total_pets <> 0 THEN CAST((2 * CAST(adopted_count AS BIGINT) * 10000 + total_pets) // (2 * total_pets) AS DOUBLE) / 10000 END AS adoption_rate,
  CASE WHEN total_pets <> 0 THEN CAST((2 * CAST(transferred_count AS BIGINT) * 10000 + total_pets) // (2 * total_pets) AS DOUBLE) / 10000 END AS transfer_rate,
  CASE WHEN total_pets <> 0 THEN CAST((2 * CAST(died_or_euthanized_count AS BIGINT) * 10000 + total_pets) // (2 * total_pets) AS DOUBLE) / 10000 END AS died_or_euthanized_rate
FROM g ORDER BY 1, 2, 3
