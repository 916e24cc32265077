-- uses: staging
g AS (SELECT animal_id, count(*) AS n FROM staging GROUP BY animal_id)
SELECT CAST(CASE WHEN count(animal_id) > 0 THEN coalesce(sum(n) FILTER (WHERE n > 1), 0) END AS BIGINT) AS rows_with_shared_id,
  CAST(CASE WHEN count(animal_id) > 0 THEN count(animal_id) END AS BIGINT) AS distinct_ids
FROM g
