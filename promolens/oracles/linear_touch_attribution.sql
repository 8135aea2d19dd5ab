WITH per_customer AS (
    SELECT customer_id, COUNT(*) AS n, SUM(net_revenue) AS lifetime FROM clean_customer_transactions GROUP BY customer_id
),
credits AS (
    SELECT t.referral_source AS channel, t.customer_id, p.lifetime::DECIMAL(38,10) / p.n AS credit
    FROM clean_customer_transactions t JOIN per_customer p ON t.customer_id = p.customer_id
),
g AS (SELECT channel, COUNT(DISTINCT customer_id) AS customers, SUM(credit) AS credit FROM credits GROUP BY channel)
SELECT channel, customers::BIGINT AS customers,
    ROUND(credit + sign(credit) * 1e-9, 2)::DECIMAL(38,2) AS attributed_revenue,
    ROUND(credit * 100 / SUM(credit) OVER () + sign(credit) * 1e-9, 1)::DECIMAL(38,1) AS pct_of_total_revenue
FROM g
