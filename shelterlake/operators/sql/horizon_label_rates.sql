-- uses: staging
c AS (
  SELECT animal_type, length_of_stay_days AS d FROM staging
  WHERE animal_type IN ('Dog', 'Cat') AND outcome_type = 'Adoption' AND length_of_stay_days >= 0
),
w AS (SELECT * FROM (VALUES (7), (14), (30), (60)) t(window_days)),
g AS (SELECT c.animal_type, w.window_days, count(*) AS n, count(*) FILTER (WHERE c.d <= w.window_days) AS p FROM c, w GROUP BY 1, 2)
SELECT animal_type, CAST(window_days AS INTEGER) AS window_days, CAST(n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
  CASE WHEN n <> 0 THEN CAST((2 * CAST(p AS BIGINT) * 10000 + n) // (2 * n) AS DOUBLE) / 10000 END AS positive_rate
FROM g ORDER BY 1, 2
