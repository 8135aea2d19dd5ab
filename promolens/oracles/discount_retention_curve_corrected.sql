WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id NULLS FIRST,
                 referral_source NULLS FIRST, order_value NULLS FIRST, discount_applied NULLS FIRST, items_purchased NULLS FIRST, campaign_reference NULLS FIRST) AS pos
    FROM clean_customer_transactions
),
per AS (
    SELECT customer_id, MAX(CASE WHEN pos = 1 THEN transaction_date END) AS cohort_date,
        CASE WHEN MAX(CASE WHEN pos = 1 THEN discount_applied END) > 0 THEN 'Discount Cohort' ELSE 'Full Price Cohort' END AS cohort_type
    FROM ordered GROUP BY customer_id
),
sizes AS (SELECT cohort_type, COUNT(*) AS n FROM per GROUP BY cohort_type),
activity AS (
    SELECT p.cohort_type, t.customer_id,
        (date_part('year', age(t.transaction_date, p.cohort_date)) * 12
         + date_part('month', age(t.transaction_date, p.cohort_date)))::INTEGER AS off
    FROM clean_customer_transactions t JOIN per p ON t.customer_id = p.customer_id
    WHERE t.transaction_date IS NOT NULL AND p.cohort_date IS NOT NULL
)
SELECT a.cohort_type, a.off::INTEGER AS months_since_first_purchase, COUNT(DISTINCT a.customer_id)::BIGINT AS active_customers,
    ROUND(COUNT(DISTINCT a.customer_id) * 100.0 / MAX(s.n) + 1e-9, 1)::DECIMAL(18,1) AS retention_rate_pct
FROM activity a JOIN sizes s ON a.cohort_type = s.cohort_type
WHERE a.off BETWEEN 0 AND 12
GROUP BY a.cohort_type, a.off
