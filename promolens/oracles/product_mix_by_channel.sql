WITH lines AS (
    SELECT DISTINCT TRIM(transaction_id) AS transaction_id, UPPER(TRIM(product_id)) AS product_id,
        COALESCE(UPPER(LEFT(NULLIF(TRIM(product_category), ''), 1)) || LOWER(SUBSTRING(TRIM(product_category), 2)), 'Unknown') AS product_category,
        TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(quantity), '') AS DECIMAL(38,10))) AS INTEGER) AS quantity,
        TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(line_value), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS line_value
    FROM staging_order_lines WHERE TRIM(transaction_id) <> '' AND TRIM(product_id) <> ''
), mix AS (
    SELECT COALESCE((SELECT MIN(referral_source) FROM clean_customer_transactions t WHERE t.transaction_id = l.transaction_id), 'Unknown') AS channel, l.*
    FROM lines l
)
SELECT channel, product_category, COUNT(DISTINCT transaction_id) AS orders, COALESCE(SUM(quantity), 0)::BIGINT AS units,
    COALESCE(SUM(line_value), 0)::DECIMAL(38,2) AS sales,
    ROUND(COALESCE(SUM(line_value), 0) * 100 / NULLIF(SUM(SUM(line_value)) OVER (PARTITION BY channel), 0) + 1e-9, 1)::DECIMAL(38,1) AS pct_of_channel_sales
FROM mix GROUP BY channel, product_category
