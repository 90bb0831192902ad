WITH latest AS (
    SELECT * FROM progress_rows
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY reported_at DESC) = 1
),
latest_total AS (
    SELECT *, product_biontechpfizer_1 + product_moderna_1 + product_astrazeneca_1 + product_biontechpfizer_2 + product_moderna_2 + product_astrazeneca_2 AS total FROM latest
),
items AS (
    SELECT region_id, reported_at, 'biontechpfizer' AS product, 1 AS dose, product_biontechpfizer_1 AS count, total FROM latest_total
    UNION ALL SELECT region_id, reported_at, 'moderna' AS product, 1 AS dose, product_moderna_1 AS count, total FROM latest_total
    UNION ALL SELECT region_id, reported_at, 'astrazeneca' AS product, 1 AS dose, product_astrazeneca_1 AS count, total FROM latest_total
    UNION ALL SELECT region_id, reported_at, 'biontechpfizer' AS product, 2 AS dose, product_biontechpfizer_2 AS count, total FROM latest_total
    UNION ALL SELECT region_id, reported_at, 'moderna' AS product, 2 AS dose, product_moderna_2 AS count, total FROM latest_total
    UNION ALL SELECT region_id, reported_at, 'astrazeneca' AS product, 2 AS dose, product_astrazeneca_2 AS count, total FROM latest_total
)
SELECT region_id, reported_at, product, CAST(dose AS INTEGER) AS dose, count,
       count / NULLIF(total, 0) AS share
FROM items
