WITH once AS (
    SELECT * FROM clean_customer_transactions WHERE transaction_date IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, transaction_id ORDER BY transaction_date, referral_source, net_revenue NULLS LAST) = 1
), ordered AS (
    SELECT *, LEAD(transaction_date) OVER w - transaction_date AS days, ROW_NUMBER() OVER w AS n
    FROM once WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
)
SELECT referral_source AS acquisition_channel, COUNT(*) AS customers,
    ROUND(AVG(net_revenue) + sign(AVG(net_revenue)) * 1e-9, 2)::DECIMAL(18,2) AS avg_first_order_value,
    COUNT(days) AS returning_customers, ROUND(COUNT(days) * 100 / COUNT(*) + 1e-9, 1)::DECIMAL(18,1) AS returning_pct,
    COUNT(*) FILTER (WHERE days <= 90) AS returned_within_90_days,
    ROUND(quantile_cont(days, 0.5) + 1e-9, 0)::DECIMAL(18,0) AS median_days_to_second
FROM ordered WHERE n = 1 GROUP BY referral_source
