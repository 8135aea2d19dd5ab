WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id NULLS FIRST,
                 referral_source NULLS FIRST, order_value NULLS FIRST, discount_applied NULLS FIRST, items_purchased NULLS FIRST, campaign_reference NULLS FIRST) AS pos,
        COUNT(*) OVER (PARTITION BY customer_id) AS n
    FROM clean_customer_transactions
),
facts AS (
    SELECT customer_id, COUNT(*) AS purchases, COUNT(DISTINCT transaction_id) AS orders, SUM(net_revenue) AS ltv,
        MIN(transaction_date) AS first_d, MAX(transaction_date) AS last_d,
        MAX(CASE WHEN pos = 1 THEN referral_source END) AS first_ch, MAX(CASE WHEN pos = n THEN referral_source END) AS last_ch,
        MIN(discount_applied) > 0 AS disc
    FROM ordered GROUP BY customer_id
),
onboard AS (
    SELECT c.customer_id, COUNT(DISTINCT e.campaign_id) AS emails
    FROM clean_customer_master c LEFT JOIN clean_email_campaigns e ON e.send_date BETWEEN c.signup_date AND c.signup_date + 90
    GROUP BY c.customer_id
),
ids AS (SELECT customer_id FROM clean_customer_master UNION SELECT customer_id FROM clean_customer_transactions)
SELECT i.customer_id, c.customer_id IS NOT NULL AS in_master, c.signup_date, c.customer_segment, c.age_group, c.email_opt_in,
    COALESCE(f.purchases, 0)::BIGINT AS purchases, COALESCE(f.orders, 0)::BIGINT AS distinct_orders,
    f.ltv::DECIMAL(38,2) AS lifetime_revenue, f.first_d AS first_purchase_date, f.last_d AS last_purchase_date,
    f.first_ch AS first_channel, f.last_ch AS last_channel, f.disc AS discount_acquired,
    COALESCE(o.emails, 0)::BIGINT AS onboarding_emails,
    CASE WHEN f.last_d < DATE '2025-01-01' - 90 THEN 'Churned' WHEN COALESCE(f.orders, 0) >= 3 THEN 'Active Repeat'
         WHEN COALESCE(f.orders, 0) = 1 THEN 'One-Time Buyer' ELSE 'Occasional' END AS customer_status
FROM ids i LEFT JOIN clean_customer_master c ON c.customer_id = i.customer_id
LEFT JOIN facts f ON f.customer_id = i.customer_id LEFT JOIN onboard o ON o.customer_id = i.customer_id
