SELECT customer_segment, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS purchases,
    ROUND(COUNT(*) FILTER (WHERE discount_applied > 0) * 100 / COUNT(*) + 1e-9, 1)::DECIMAL(18,1) AS discounted_purchases_pct,
    ROUND(SUM(discount_applied) FILTER (WHERE order_value IS NOT NULL) * 100 / NULLIF(SUM(order_value), 0) + 1e-9, 1)::DECIMAL(38,1) AS discount_pct_of_gross,
    ROUND(AVG(order_value) FILTER (WHERE discount_applied <= 0) + 1e-9, 2)::DECIMAL(18,2) AS avg_full_price_order,
    ROUND(AVG(order_value) FILTER (WHERE discount_applied > 0) + 1e-9, 2)::DECIMAL(18,2) AS avg_discounted_order
FROM clean_customer_transactions JOIN clean_customer_master USING (customer_id) GROUP BY customer_segment
