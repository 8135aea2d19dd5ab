WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id NULLS FIRST,
                 referral_source NULLS FIRST, order_value NULLS FIRST, discount_applied NULLS FIRST, items_purchased NULLS FIRST, campaign_reference NULLS FIRST) AS pos
    FROM clean_customer_transactions
)
SELECT customer_id, COUNT(*)::BIGINT AS purchases, SUM(net_revenue)::DECIMAL(38,2) AS revenue,
    MIN(transaction_date) AS first_purchase_date, MAX(CASE WHEN pos = 1 THEN referral_source END) AS first_channel
FROM ordered GROUP BY customer_id
