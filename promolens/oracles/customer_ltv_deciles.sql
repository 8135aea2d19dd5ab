WITH values_ AS (
    SELECT customer_id, SUM(net_revenue) AS ltv, COUNT(*) AS purchases, COUNT(*) FILTER (WHERE discount_applied > 0) AS discounted
    FROM clean_customer_transactions GROUP BY customer_id HAVING SUM(net_revenue) IS NOT NULL
), tiles AS (SELECT *, NTILE(10) OVER (ORDER BY ltv, customer_id) AS ltv_decile FROM values_)
SELECT ltv_decile::INTEGER AS ltv_decile, COUNT(*) AS customers, SUM(ltv)::DECIMAL(38,2) AS revenue,
    ROUND(SUM(ltv) * 100 / NULLIF(SUM(SUM(ltv)) OVER (), 0) + sign(SUM(ltv)) * 1e-9, 1)::DECIMAL(38,1) AS pct_of_total_revenue,
    SUM(purchases)::BIGINT AS purchases,
    ROUND(SUM(discounted) * 100 / SUM(purchases) + 1e-9, 1)::DECIMAL(18,1) AS discounted_purchases_pct
FROM tiles GROUP BY ltv_decile
