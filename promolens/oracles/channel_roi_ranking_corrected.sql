WITH u AS (
    SELECT 'Email' AS channel,
        (SELECT SUM(net_revenue) FROM clean_customer_transactions WHERE campaign_reference IN (SELECT campaign_id FROM clean_email_campaigns)) AS revenue,
        (SELECT SUM(cost) FROM clean_email_campaigns) AS spend
    UNION ALL SELECT 'Paid Ads', SUM(revenue), SUM(spend) FROM clean_paid_ads
    UNION ALL SELECT 'Social Organic', (SELECT SUM(net_revenue) FROM clean_customer_transactions WHERE referral_source = 'Social'), 0
),
r AS (SELECT *, RANK() OVER (ORDER BY (revenue - spend) / NULLIF(spend, 0) DESC NULLS LAST) AS rk FROM u)
SELECT CASE WHEN rk = 1 THEN 'BEST PERFORMER' WHEN rk = MAX(rk) OVER () THEN 'NEEDS IMPROVEMENT' ELSE 'Good Performance' END
        AS performance_status,
    channel, ROUND(revenue, 2)::DECIMAL(38,2) AS total_revenue, ROUND(spend, 2)::DECIMAL(38,2) AS total_spend,
    ROUND((revenue - spend) * 100 / NULLIF(spend, 0) + sign(revenue - spend) * 1e-9, 2)::DECIMAL(38,2) AS roi_percentage
FROM r
