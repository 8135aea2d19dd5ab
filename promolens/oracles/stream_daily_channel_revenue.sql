SELECT transaction_date, referral_source, COUNT(*)::BIGINT AS transactions, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
    SUM(net_revenue)::DECIMAL(38,2) AS revenue
FROM clean_customer_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
