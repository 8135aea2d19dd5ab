WITH latest AS (SELECT MAX(transaction_date) AS latest FROM clean_customer_transactions),
ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id NULLS FIRST,
                 referral_source NULLS FIRST, order_value NULLS FIRST, discount_applied NULLS FIRST, items_purchased NULLS FIRST, campaign_reference NULLS FIRST) AS pos
    FROM clean_customer_transactions
),
per AS (
    SELECT customer_id, MAX(CASE WHEN pos = 1 THEN discount_applied END) AS d, MAX(CASE WHEN pos = 1 THEN order_value END) AS fv, COUNT(DISTINCT transaction_id) AS purchases,
        SUM(net_revenue) AS ltv, AVG(net_revenue) AS mean_net, SUM(discount_applied) AS discounts,
        COUNT(*) FILTER (WHERE discount_applied > 0) * 100.0 / COUNT(*) AS share,
        MAX(transaction_date) - MIN(transaction_date) AS lifespan,
        (SELECT latest FROM latest) - MAX(transaction_date) AS recency
    FROM ordered GROUP BY customer_id
),
typed AS (
    SELECT *, CASE WHEN d > 0 THEN 'Discount Acquisition' ELSE 'Full Price Acquisition' END AS acquisition_type,
        CASE WHEN d = 0 THEN 'No Discount' WHEN d <= 10 THEN 'Low Discount (≤$10)'
             WHEN d <= 25 THEN 'Medium Discount ($10-$25)' ELSE 'High Discount (>$25)' END AS tier
    FROM per
),
g AS (
    SELECT acquisition_type, tier, COUNT(*) AS n, AVG(fv) AS fv, AVG(d) AS d, AVG(ltv) AS ltv, AVG(purchases) AS p,
        AVG(mean_net) AS mn, AVG(share) AS share, AVG(discounts) AS disc, AVG(lifespan) AS life, AVG(recency) AS rec,
        COUNT(*) FILTER (WHERE recency > 90) AS churned
    FROM typed GROUP BY acquisition_type, tier
)
SELECT acquisition_type, tier AS acquisition_discount_tier, n::BIGINT AS total_customers,
    ROUND(fv + sign(fv) * 1e-9, 2)::DECIMAL(18,2) AS avg_first_order_value,
    ROUND(d + sign(d) * 1e-9, 2)::DECIMAL(18,2) AS avg_first_discount,
    ROUND(ltv + sign(ltv) * 1e-9, 2)::DECIMAL(38,2) AS avg_lifetime_value,
    ROUND(p + 1e-9, 1)::DECIMAL(18,1) AS avg_lifetime_purchases,
    ROUND(mn + sign(mn) * 1e-9, 2)::DECIMAL(18,2) AS avg_order_value,
    ROUND(share + 1e-9, 1)::DECIMAL(18,1) AS avg_pct_discount_purchases,
    ROUND(disc + sign(disc) * 1e-9, 2)::DECIMAL(38,2) AS avg_total_discounts,
    ROUND(life + 1e-9, 0)::DECIMAL(18,0) AS avg_lifespan_days,
    ROUND(rec + 1e-9, 0)::DECIMAL(18,0) AS avg_days_since_last_purchase,
    churned::BIGINT AS likely_churned_customers,
    ROUND(churned * 100.0 / n + 1e-9, 1)::DECIMAL(18,1) AS churn_rate_pct,
    ROUND(ltv / NULLIF(d, 0) + sign(ltv / NULLIF(d, 0)) * 1e-9, 2)::DECIMAL(38,2) AS ltv_per_discount_dollar
FROM g
