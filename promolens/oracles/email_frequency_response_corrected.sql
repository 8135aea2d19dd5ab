WITH em AS (SELECT date_trunc('month', send_date) AS m, COUNT(DISTINCT campaign_id) AS emails
            FROM clean_email_campaigns WHERE send_date IS NOT NULL GROUP BY 1),
cm AS (
    SELECT t.customer_id, date_trunc('month', t.transaction_date) AS m, COUNT(DISTINCT t.transaction_id) AS purchases,
        SUM(t.net_revenue) AS revenue
    FROM clean_customer_transactions t JOIN clean_customer_master c ON t.customer_id = c.customer_id
    WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2
),
exposure AS (SELECT cm.*, COALESCE(em.emails, 0) AS emails FROM cm LEFT JOIN em ON em.m = cm.m),
tiers AS (
    SELECT *, CASE WHEN emails = 0 THEN '0 - No Emails' WHEN emails <= 2 THEN '1-2 - Low Frequency'
        WHEN emails <= 5 THEN '3-5 - Medium Frequency' WHEN emails <= 8 THEN '6-8 - High Frequency'
        ELSE '9+ - Very High Frequency' END AS tier
    FROM exposure
)
SELECT tier AS email_frequency_tier, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
    ROUND(AVG(emails) + 1e-9, 1)::DECIMAL(18,1) AS avg_emails,
    ROUND(AVG(purchases) + 1e-9, 2)::DECIMAL(18,2) AS avg_purchases,
    ROUND(AVG(revenue) + sign(AVG(revenue)) * 1e-9, 2)::DECIMAL(38,2) AS avg_revenue,
    ROUND(SUM(revenue), 2)::DECIMAL(38,2) AS total_revenue,
    ROUND(AVG(purchases * 100.0 / NULLIF(emails, 0)) + 1e-9, 2)::DECIMAL(18,2) AS conversion_rate_pct,
    ROUND(AVG(revenue / NULLIF(emails, 0)) + sign(AVG(revenue / NULLIF(emails, 0))) * 1e-9, 2)::DECIMAL(38,2) AS revenue_per_email,
    RANK() OVER (ORDER BY AVG(revenue / NULLIF(emails, 0)) DESC NULLS FIRST)::INTEGER AS efficiency_rank
FROM tiers GROUP BY tier
