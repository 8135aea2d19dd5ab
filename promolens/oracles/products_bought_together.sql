WITH lines AS (
    SELECT DISTINCT TRIM(transaction_id) AS transaction_id, UPPER(TRIM(product_id)) AS product_id,
        COALESCE(UPPER(LEFT(NULLIF(TRIM(product_category), ''), 1)) || LOWER(SUBSTRING(TRIM(product_category), 2)), 'Unknown') AS product_category,
        TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(quantity), '') AS DECIMAL(38,10))) AS INTEGER) AS quantity,
        TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(line_value), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS line_value
    FROM staging_order_lines WHERE TRIM(transaction_id) <> '' AND TRIM(product_id) <> ''
), items AS (SELECT DISTINCT transaction_id, product_id FROM lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
    COUNT(*) / (SELECT COUNT(*) FROM items WHERE product_id = a.product_id) AS confidence_a_to_b,
    COUNT(*) / (SELECT COUNT(*) FROM items WHERE product_id = b.product_id) AS confidence_b_to_a,
    COUNT(*) * (SELECT COUNT(DISTINCT transaction_id) FROM items)
        / ((SELECT COUNT(*) FROM items WHERE product_id = a.product_id) * (SELECT COUNT(*) FROM items WHERE product_id = b.product_id)) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
