WITH numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, transaction_id, referral_source) AS n,
        COUNT(*) OVER (PARTITION BY customer_id) AS total
    FROM clean_customer_transactions
), ends AS (
    SELECT customer_id, MAX(referral_source) FILTER (WHERE n = 1) AS first_channel,
        MAX(referral_source) FILTER (WHERE n = total) AS last_channel, SUM(net_revenue) AS revenue
    FROM numbered GROUP BY customer_id
)
SELECT first_channel, last_channel, COUNT(*) AS customers, SUM(revenue)::DECIMAL(38,2) AS revenue FROM ends GROUP BY 1, 2
