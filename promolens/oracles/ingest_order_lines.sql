WITH lines AS (
    SELECT DISTINCT TRIM(transaction_id) AS transaction_id, UPPER(TRIM(product_id)) AS product_id,
        COALESCE(UPPER(LEFT(NULLIF(TRIM(product_category), ''), 1)) || LOWER(SUBSTRING(TRIM(product_category), 2)), 'Unknown') AS product_category,
        TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(quantity), '') AS DECIMAL(38,10))) AS INTEGER) AS quantity,
        TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(line_value), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS line_value
    FROM staging_order_lines WHERE TRIM(transaction_id) <> '' AND TRIM(product_id) <> ''
)
SELECT * FROM lines
