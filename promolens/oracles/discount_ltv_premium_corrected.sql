WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id NULLS FIRST,
                 referral_source NULLS FIRST, order_value NULLS FIRST, discount_applied NULLS FIRST, items_purchased NULLS FIRST, campaign_reference NULLS FIRST) AS pos
    FROM clean_customer_transactions
),
per AS (
    SELECT customer_id, CASE WHEN MAX(CASE WHEN pos = 1 THEN discount_applied END) > 0 THEN 'Discount' ELSE 'Full Price' END AS t,
        SUM(net_revenue) AS ltv, COUNT(*) AS n
    FROM ordered GROUP BY customer_id
),
s AS (
    SELECT AVG(ltv) FILTER (WHERE t = 'Full Price') AS fl, AVG(ltv) FILTER (WHERE t = 'Discount') AS dl,
        AVG(CASE WHEN n > 1 THEN 100.0 ELSE 0 END) FILTER (WHERE t = 'Full Price') AS fr,
        AVG(CASE WHEN n > 1 THEN 100.0 ELSE 0 END) FILTER (WHERE t = 'Discount') AS dr
    FROM per
)
SELECT 'Discount Acquisition LTV Impact' AS metric, ROUND(fl + sign(fl) * 1e-9, 2)::DECIMAL(38,2) AS full_price_avg_ltv,
    ROUND(dl + sign(dl) * 1e-9, 2)::DECIMAL(38,2) AS discount_avg_ltv,
    ROUND((fl - dl) * 100 / NULLIF(dl, 0) + sign(fl - dl) * 1e-9, 1)::DECIMAL(38,1) AS ltv_premium_pct FROM s
UNION ALL
SELECT 'Repeat Purchase Rate', ROUND(fr + 1e-9, 1)::DECIMAL(38,2), ROUND(dr + 1e-9, 1)::DECIMAL(38,2),
    ROUND(fr - dr + sign(fr - dr) * 1e-9, 1)::DECIMAL(38,1) FROM s
