-- uses: staging
final AS (SELECT * FROM staging)
SELECT * FROM final
