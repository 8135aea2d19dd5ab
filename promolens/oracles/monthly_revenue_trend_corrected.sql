WITH m AS (
    SELECT date_trunc('month', transaction_date) AS m, COUNT(DISTINCT transaction_id) AS tx,
        COUNT(DISTINCT customer_id) AS cu, SUM(net_revenue) AS rev, AVG(net_revenue) AS aov, SUM(items_purchased) AS items
    FROM clean_customer_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
),
spine AS (
    SELECT unnest(generate_series((SELECT MIN(m) FROM m), (SELECT MAX(m) FROM m), INTERVAL 1 MONTH)) AS m
),
f AS (
    SELECT s.m, COALESCE(tx, 0) AS tx, COALESCE(cu, 0) AS cu, COALESCE(rev, 0) AS rev, aov, COALESCE(items, 0) AS items
    FROM spine s LEFT JOIN m ON m.m = s.m
)
SELECT strftime(m, '%Y-%m') AS month, tx::BIGINT AS transactions, cu::BIGINT AS unique_customers,
    ROUND(rev, 2)::DECIMAL(38,2) AS total_revenue, ROUND(aov + sign(aov) * 1e-9, 2)::DECIMAL(18,2) AS avg_order_value,
    items::BIGINT AS items_sold,
    ROUND((rev - LAG(rev) OVER w) * 100 / NULLIF(LAG(rev) OVER w, 0) + sign(rev - LAG(rev) OVER w) * 1e-9, 1)::DECIMAL(18,1) AS mom_revenue_growth_pct,
    ROUND((tx - LAG(tx) OVER w) * 100.0 / NULLIF(LAG(tx) OVER w, 0) + sign(tx - LAG(tx) OVER w) * 1e-9, 1)::DECIMAL(18,1) AS mom_transaction_growth_pct,
    ROUND(AVG(rev) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) + 1e-9, 2)::DECIMAL(38,2) AS revenue_3mo_moving_avg,
    ROUND(SUM(rev) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DECIMAL(38,2) AS revenue_running_total,
    RANK() OVER (ORDER BY rev DESC NULLS FIRST)::INTEGER AS revenue_rank
FROM f WINDOW w AS (ORDER BY m)
