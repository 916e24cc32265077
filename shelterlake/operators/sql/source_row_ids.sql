-- Line positions by export order.
SELECT row_order, CAST(row_number() OVER (ORDER BY row_order) AS BIGINT) AS source_row_id FROM shelter_stays
