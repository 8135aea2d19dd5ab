SELECT 'Clean Transactions' AS table_name, COUNT(*)::BIGINT AS total_rows, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
    COUNT(DISTINCT referral_source)::BIGINT AS unique_sources, ROUND(SUM(net_revenue), 2)::DECIMAL(38,2) AS total_revenue,
    MIN(transaction_date) AS earliest_transaction, MAX(transaction_date) AS latest_transaction FROM clean_customer_transactions
