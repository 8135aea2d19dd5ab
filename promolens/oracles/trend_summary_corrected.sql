WITH monthly AS (
    SELECT date_trunc('month', transaction_date) AS m, SUM(net_revenue) AS rev
    FROM clean_customer_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
),
ends AS (
    SELECT (SELECT rev FROM monthly ORDER BY m LIMIT 1) AS first_rev, (SELECT rev FROM monthly ORDER BY m DESC LIMIT 1) AS last_rev,
        (SELECT date_diff('month', MIN(m), MAX(m)) + 1 FROM monthly) AS months
)
SELECT strftime(MIN(transaction_date), '%Y-%m-%d') AS data_start_date, strftime(MAX(transaction_date), '%Y-%m-%d') AS data_end_date,
    ROUND(SUM(net_revenue), 2)::DECIMAL(38,2) AS total_revenue_analyzed,
    ROUND(AVG(net_revenue) + 1e-9, 2)::DECIMAL(18,2) AS avg_order_value, MAX(months)::BIGINT AS months_of_data,
    ROUND((MAX(last_rev) - MAX(first_rev)) * 100 / NULLIF(MAX(first_rev), 0)
          + sign(MAX(last_rev) - MAX(first_rev)) * 1e-9, 1)::DECIMAL(18,1) AS total_growth_pct
FROM clean_customer_transactions, ends
